WITH kept AS (
    SELECT *, (nationality, occupation, risk_score) AS state
    FROM legacy_customer_history
    WHERE rec_start <= rec_end AND (nationality IS NOT NULL OR occupation IS NOT NULL OR risk_score IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, rec_start
        ORDER BY rec_end DESC, risk_score DESC NULLS LAST, nationality DESC NULLS LAST, occupation DESC NULLS LAST
    ) = 1
)
SELECT customer_id, nationality, occupation, risk_score, rec_start,
    coalesce(lead(rec_start) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(rec_start) OVER w IS NULL AS is_active
FROM (SELECT * FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY rec_start))
WINDOW w AS (PARTITION BY customer_id ORDER BY rec_start)
