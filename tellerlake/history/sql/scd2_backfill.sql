-- uses: customer_deliveries
SELECT customer_id, (row_number() OVER w)::INT AS version_no,
    full_name, date_of_birth, nationality, occupation, risk_score, drop_date AS rec_start,
    coalesce(lead(drop_date) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(drop_date) OVER w IS NULL AS is_active
FROM (
    SELECT *, (full_name, date_of_birth, nationality, occupation, risk_score) AS state FROM customer_deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY drop_date)
)
WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date)
