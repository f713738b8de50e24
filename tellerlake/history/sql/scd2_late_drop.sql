-- uses: account_deliveries
WITH openings AS (
    SELECT *, (account_type, status, balance) AS state
    FROM (SELECT unnest([true, false]) AS is_complete)
    JOIN account_deliveries ON is_complete OR drop_date <> DATE '2026-04-01'
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY is_complete, account_id ORDER BY drop_date)
),
histories AS (
    SELECT is_complete, account_id, account_type, status, balance, drop_date AS rec_start,
        coalesce(lead(drop_date) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(drop_date) OVER w IS NULL AS is_active
    FROM openings
    WINDOW w AS (PARTITION BY is_complete, account_id ORDER BY drop_date)
)
SELECT fitted.* EXCLUDE (is_complete),
    CASE WHEN was.rec_end IS NULL THEN 'added' WHEN was.rec_end <> fitted.rec_end THEN 'adjusted' ELSE 'kept' END
        AS effect
FROM (SELECT * FROM histories WHERE is_complete) fitted
LEFT JOIN (SELECT * FROM histories WHERE NOT is_complete) was USING (account_id, rec_start)
