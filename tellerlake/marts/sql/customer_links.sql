-- uses: relation_deliveries
WITH latest AS (
    SELECT * FROM relation_deliveries
    WHERE customer_id1 <> customer_id2
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY customer_id1, customer_id2)
)
SELECT customer_id1 AS customer_id, customer_id2 AS related_id, relationship_type FROM latest
UNION
SELECT customer_id2, customer_id1, relationship_type FROM latest
