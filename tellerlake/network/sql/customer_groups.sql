-- uses: adjacent_customers, current_customers
WITH RECURSIVE everyone AS (
    SELECT customer_id FROM raw_customers
    UNION SELECT customer_id FROM raw_account_customer
    UNION SELECT unnest([customer_id1, customer_id2]) FROM raw_customer_customer
),
reach(origin, customer_id) AS (
    SELECT customer_id, customer_id FROM everyone
    UNION
    SELECT origin, related_id FROM reach JOIN adjacent_customers USING (customer_id) WHERE related_id > origin
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    max(risk_score) OVER (PARTITION BY group_id) AS group_max_risk
FROM (SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY customer_id)
LEFT JOIN current_customers USING (customer_id)
