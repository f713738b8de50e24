-- uses: transaction_deliveries
SELECT * FROM transaction_deliveries QUALIFY drop_date = max(drop_date) OVER (PARTITION BY transaction_id)
