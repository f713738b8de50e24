-- Every delivered row of every feed, with its key, its landing file and its other values as one text.
SELECT *, feed || '_' || strftime(drop_date, '%Y%m%d') || '.parquet' AS filename
FROM (
    SELECT 'customers' AS feed, drop_date, customer_id AS key1, '' AS key2, t::VARCHAR AS content FROM raw_customers t
    UNION ALL SELECT 'accounts', drop_date, account_id, '', t::VARCHAR FROM raw_accounts t
    UNION ALL SELECT 'account_customer', drop_date, account_id, customer_id, t::VARCHAR FROM raw_account_customer t
    UNION ALL SELECT 'customer_customer', drop_date, customer_id1, customer_id2, t::VARCHAR FROM raw_customer_customer t
    UNION ALL SELECT 'transactions', drop_date, transaction_id, '', t::VARCHAR FROM raw_transactions t
)
