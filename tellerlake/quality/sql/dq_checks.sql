-- uses: transaction_rows
WITH cells AS (
    SELECT 'customers' AS feed, * FROM (SELECT COLUMNS(* EXCLUDE (drop_date))::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'accounts', * FROM (SELECT COLUMNS(* EXCLUDE (drop_date))::VARCHAR FROM raw_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'account_customer', * FROM (SELECT COLUMNS(* EXCLUDE (drop_date)) FROM raw_account_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer_customer', * FROM (SELECT COLUMNS(* EXCLUDE (drop_date)) FROM raw_customer_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'transactions', * FROM (SELECT COLUMNS(* EXCLUDE (drop_date))::VARCHAR FROM raw_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
judged AS (
    SELECT *, CASE
        WHEN column_name IN ('transaction_date', 'record_date', 'start_date')
            THEN regexp_full_match(cell, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell NOT LIKE '0000%'
                AND try_strptime(replace(cell, '-', ''), '%Y%m%d') IS NOT NULL
        WHEN column_name = 'transaction_timestamp'
            THEN cell IN (SELECT transaction_timestamp FROM transaction_rows WHERE sent_at IS NOT NULL)
        WHEN column_name IN ('amount', 'balance') THEN try_cast(cell AS DECIMAL(18, 2)) IS NOT NULL
        WHEN column_name = 'risk_score' THEN try_cast(cell AS BIGINT) BETWEEN 10 AND 94
        WHEN column_name = 'nationality' THEN cell IN ('US', 'UK', 'IN', 'BR', 'NG', 'CN')
        WHEN column_name = 'account_type' THEN cell IN ('Savings', 'Checking', 'Credit Card', 'Investment', 'Loan')
        WHEN column_name = 'currency' AND feed = 'accounts' THEN cell IN ('USD', 'EUR', 'GBP')
        WHEN column_name = 'currency' THEN cell = 'USD'
        WHEN column_name = 'status' THEN cell IN ('Active', 'Dormant', 'Closed')
        WHEN column_name = 'relationship_type' AND feed = 'account_customer'
            THEN cell IN ('Primary Owner', 'Joint Owner', 'Authorized', 'Beneficiary')
        WHEN column_name = 'relationship_type'
            THEN cell IN ('Family', 'Business Partner', 'Close Associate', 'Employer')
        WHEN column_name = 'transaction_type' THEN cell IN ('Transfer', 'Wire', 'Payment', 'Deposit', 'Withdrawal')
        WHEN column_name = 'channel' THEN cell IN ('Mobile App', 'Internet Banking', 'Branch', 'ATM', 'Third Party')
        ELSE true END AS is_fine
    FROM cells
),
feed_columns AS (
    SELECT 'customers' AS feed, column_name FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE raw_accounts)
    UNION ALL SELECT 'account_customer', column_name FROM (DESCRIBE raw_account_customer)
    UNION ALL SELECT 'customer_customer', column_name FROM (DESCRIBE raw_customer_customer)
    UNION ALL SELECT 'transactions', column_name FROM (DESCRIBE raw_transactions)
)
SELECT feed, column_name, count(judged.feed) AS row_count,
    count(judged.feed) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (length(cell) > 500) AS too_long_count,
    if(column_name = 'account_to', (SELECT count(*) FROM raw_transactions WHERE account_to = account_from),
        count(*) FILTER (cell IS NOT NULL AND NOT is_fine)) AS invalid_count
FROM feed_columns LEFT JOIN judged USING (feed, column_name)
WHERE column_name <> 'drop_date'
GROUP BY feed, column_name
