-- uses: customer_deliveries
WITH versions AS (
    SELECT customer_id, full_name, nationality, risk_score, drop_date AS rec_start,
        coalesce(lead(drop_date) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(drop_date) OVER w IS NULL AS is_active
    FROM (
        SELECT *, (full_name, nationality, risk_score) AS state FROM customer_deliveries
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY drop_date)
    )
    WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date)
)
SELECT * FROM (SELECT unnest([DATE '2026-01-31', DATE '2026-04-01', DATE '2026-06-19']) AS as_of)
JOIN versions ON as_of BETWEEN rec_start AND rec_end
