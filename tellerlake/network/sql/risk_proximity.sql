-- uses: adjacent_customers, current_customers
WITH RECURSIVE reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM current_customers WHERE risk_score >= 80
    UNION ALL
    SELECT related_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN adjacent_customers USING (customer_id)
    WHERE related_id NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY related_id
)
SELECT customer_id, hops, nearest_source FROM current_customers LEFT JOIN reached USING (customer_id)
