-- uses: enrich_transactions, account_sides, current_customers, current_accounts
WITH involved AS (
    SELECT customer_id AS entity_id, 'Customer' AS entity_type, full_name AS entity_name,
        account_to AS counterparty, transaction_date, amount, is_suspicious
    FROM enrich_transactions JOIN current_customers ON customer_id = customer_from
    UNION ALL
    SELECT account_id, 'Account', account_type, counterparty, transaction_date, amount, is_suspicious
    FROM account_sides JOIN current_accounts USING (account_id)
),
totals AS (
    SELECT entity_id, entity_type, entity_name, sum(amount) AS total, count(*) FILTER (is_suspicious) AS flagged,
        count(*) FILTER (amount >= 100000) AS high, count(DISTINCT counterparty) AS partners,
        min(transaction_date) AS earliest, max(transaction_date) AS latest
    FROM involved
    WHERE transaction_date >= DATE '2026-05-20'
    GROUP BY ALL
    HAVING flagged > 0 OR total >= 100000
)
SELECT entity_id, entity_type, entity_name,
    CASE WHEN flagged >= 5 OR total >= 1000000 THEN 'Critical'
        WHEN flagged >= 3 OR total >= 500000 THEN 'Very High'
        WHEN flagged >= 1 OR total >= 200000 THEN 'High' ELSE 'Medium' END AS risk_category,
    try_cast(total AS DECIMAL(20, 2)) AS total_volume_30d, flagged AS suspicious_txn_count,
    high AS high_value_txn_count, partners AS distinct_counterparties,
    earliest AS first_flagged_date, latest AS last_flagged_date, true AS is_active, NULL::VARCHAR AS notes
FROM totals
