-- uses: gateway_deliveries
SELECT * EXCLUDE (drop_date), drop_date AS rec_start,
    coalesce(lead(drop_date) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(drop_date) OVER w IS NULL AS is_active
FROM (
    SELECT * FROM gateway_deliveries
    QUALIFY hash_diff IS DISTINCT FROM lag(hash_diff) OVER (PARTITION BY payment_id ORDER BY drop_date)
)
WINDOW w AS (PARTITION BY payment_id ORDER BY drop_date)
