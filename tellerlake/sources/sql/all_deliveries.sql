-- uses: customer_deliveries, account_deliveries, link_deliveries, relation_deliveries, transaction_deliveries
-- Every feed's deliveries, each as 'new', 'changed' or 'unchanged'.
SELECT feed, id, drop_date,
    CASE WHEN lag(hash_diff) OVER w IS NULL THEN 'new'
        WHEN lag(hash_diff) OVER w <> hash_diff THEN 'changed' ELSE 'unchanged' END AS change
FROM (
    SELECT 'customers' AS feed, [customer_id] AS id, drop_date, hash_diff FROM customer_deliveries
    UNION ALL SELECT 'accounts', [account_id], drop_date, hash_diff FROM account_deliveries
    UNION ALL SELECT 'account_customer', [account_id, customer_id], drop_date, hash_diff FROM link_deliveries
    UNION ALL SELECT 'customer_customer', [customer_id1, customer_id2], drop_date, hash_diff FROM relation_deliveries
    UNION ALL SELECT 'transactions', [transaction_id], drop_date, hash_diff FROM transaction_deliveries
)
WINDOW w AS (PARTITION BY feed, id ORDER BY drop_date)
