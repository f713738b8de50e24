-- uses: enrich_transactions, current_customers
WITH sent AS (
    SELECT customer_from AS customer_id, strftime(transaction_date, '%Y-%m') AS year_month,
        count(*) AS n, count(amount) AS priced, sum(amount) AS total, max(amount) AS largest,
        count(DISTINCT account_to) AS receivers, count(DISTINCT transaction_date) AS active_days,
        count(*) FILTER (is_suspicious) AS flagged, count(*) FILTER (amount >= 50000) AS high
    FROM enrich_transactions
    WHERE transaction_date >= DATE '2025-12-01'
    GROUP BY ALL
)
SELECT customer_id, year_month, n AS total_transactions,
    try_cast(total AS DECIMAL(20, 2)) AS total_volume,
    (sign(total) * (((abs(total) * 200)::HUGEINT + priced) // (2 * priced))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
        AS avg_transaction_amount,
    largest AS max_transaction_amount, receivers AS distinct_counterparties,
    flagged AS suspicious_transactions, high AS high_value_transactions,
    ((n * 200 + active_days) // (2 * active_days) * 0.01)::DECIMAL(10, 2) AS txn_frequency,
    try_cast(risk_score AS DECIMAL(5, 2)) AS risk_score_avg
FROM sent JOIN current_customers USING (customer_id)
