-- uses: account_deliveries
SELECT * FROM account_deliveries QUALIFY drop_date = max(drop_date) OVER (PARTITION BY account_id)
