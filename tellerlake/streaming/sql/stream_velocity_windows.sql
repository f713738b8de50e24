-- uses: transaction_deliveries
WITH firsts AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, transaction_timestamp) AS half_hour FROM transaction_deliveries
    QUALIFY drop_date = min(drop_date) OVER (PARTITION BY transaction_id)
)
SELECT account_from AS account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start FROM firsts)
WHERE account_from IS NOT NULL AND window_start IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
