-- uses: account_deliveries
SELECT account_id, account_type, currency, status, drop_date AS rec_start,
    coalesce(lead(drop_date) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(drop_date) OVER w IS NULL AS is_active
FROM (
    SELECT *, (account_type, currency, status) AS state FROM account_deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY drop_date)
)
WINDOW w AS (PARTITION BY account_id ORDER BY drop_date)
