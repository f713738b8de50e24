-- uses: enrich_transactions, current_customers
WITH sent AS (
    SELECT customer_from AS customer_id, count(*) AS n, count(amount) AS priced, sum(amount) AS total,
        count(*) FILTER (is_suspicious) AS flagged, count(DISTINCT account_to) AS receivers,
        max(amount) AS largest, max(transaction_date) AS latest
    FROM enrich_transactions
    WHERE transaction_date >= DATE '2026-05-20'
    GROUP BY ALL
)
SELECT customer_id, full_name, risk_score, n AS total_txn_count,
    try_cast(total AS DECIMAL(20, 2)) AS total_volume,
    (sign(total) * (((abs(total) * 200)::HUGEINT + priced) // (2 * priced))::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
        AS avg_txn_amount,
    flagged AS suspicious_txn_count,
    ((flagged * 20000 + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS high_risk_txn_ratio,
    receivers AS distinct_counterparties, largest AS max_single_txn, latest AS last_transaction_date,
    CASE WHEN risk_score >= 80 OR flagged >= 5 THEN 'Very High'
        WHEN risk_score >= 60 OR flagged >= 3 THEN 'High'
        WHEN risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_category
FROM sent JOIN current_customers USING (customer_id)
