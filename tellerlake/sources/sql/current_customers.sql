-- uses: customer_deliveries
SELECT * FROM customer_deliveries QUALIFY drop_date = max(drop_date) OVER (PARTITION BY customer_id)
