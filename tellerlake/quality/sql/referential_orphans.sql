WITH masters AS (
    SELECT 'account' AS kind, account_id AS missing_id, min(drop_date) AS first_master_date
    FROM raw_accounts GROUP BY ALL
    UNION ALL SELECT 'customer', customer_id, min(drop_date) FROM raw_customers GROUP BY ALL
),
mentions(kind, feed, column_name, missing_id, drop_date) AS (
    SELECT 'account', 'transactions', 'account_from', account_from, drop_date FROM raw_transactions
    UNION ALL SELECT 'account', 'transactions', 'account_to', account_to, drop_date FROM raw_transactions
    UNION ALL SELECT 'account', 'account_customer', 'account_id', account_id, drop_date FROM raw_account_customer
    UNION ALL SELECT 'customer', 'account_customer', 'customer_id', customer_id, drop_date FROM raw_account_customer
    UNION ALL SELECT 'customer', 'customer_customer', 'customer_id1', customer_id1, drop_date FROM raw_customer_customer
    UNION ALL SELECT 'customer', 'customer_customer', 'customer_id2', customer_id2, drop_date FROM raw_customer_customer
)
SELECT feed, column_name, missing_id, count(*) AS orphan_rows, min(drop_date) AS first_seen,
    max(drop_date) AS last_seen, first_master_date
FROM mentions LEFT JOIN masters USING (kind, missing_id)
WHERE missing_id IS NOT NULL AND (first_master_date IS NULL OR first_master_date > drop_date)
GROUP BY ALL
