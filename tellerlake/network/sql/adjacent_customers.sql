-- uses: related_pairs
WITH holders AS (SELECT DISTINCT account_id, customer_id FROM raw_account_customer)
SELECT customer_id, related_id FROM related_pairs
UNION
SELECT a.customer_id, b.customer_id FROM holders a JOIN holders b USING (account_id)
WHERE a.customer_id <> b.customer_id
