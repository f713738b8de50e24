-- Every two different customers that any delivered row relates, both ways.
SELECT customer_id1 AS customer_id, customer_id2 AS related_id FROM raw_customer_customer
WHERE customer_id1 <> customer_id2
UNION
SELECT customer_id2, customer_id1 FROM raw_customer_customer
WHERE customer_id1 <> customer_id2
