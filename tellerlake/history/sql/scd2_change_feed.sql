-- uses: silver_account_customer_load
SELECT account_id, customer_id, 'insert' AS action, relationship_type, hash_diff, rec_start,
    DATE '9999-12-31' AS rec_end
FROM silver_account_customer_load
WHERE rec_start = DATE '2026-06-18'
UNION ALL
SELECT account_id, customer_id, 'expire', relationship_type, hash_diff, rec_start, rec_end
FROM silver_account_customer_load
WHERE rec_end = DATE '2026-06-17'
