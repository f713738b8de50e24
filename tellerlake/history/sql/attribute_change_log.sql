-- uses: customer_deliveries
SELECT customer_id, drop_date AS changed_on, column_name, lag(new_value) OVER w AS old_value, new_value
FROM (
    SELECT customer_id, drop_date,
        unnest(['full_name', 'date_of_birth', 'nationality', 'occupation', 'risk_score']) AS column_name,
        unnest([full_name, date_of_birth::VARCHAR, nationality, occupation, risk_score::VARCHAR]) AS new_value
    FROM customer_deliveries
)
WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY drop_date)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
