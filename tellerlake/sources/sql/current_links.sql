-- uses: ranked_links
SELECT * FROM ranked_links QUALIFY drop_date = max(drop_date) OVER (PARTITION BY account_id, customer_id)
