WITH ordered AS (
    SELECT *, coalesce(rec_start <= rec_end, false) AS is_valid,
        max(rec_end) OVER (
            PARTITION BY customer_id, is_valid ORDER BY rec_start, rec_end
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM legacy_customer_history
)
SELECT customer_id, count(*) AS version_count,
    count(*) FILTER (is_active) AS active_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid AND rec_start <= reach) AS overlap_count,
    count(*) FILTER (is_valid AND rec_start > reach + 1) AS gap_count,
    active_count = 1 AND invalid_count + overlap_count + gap_count = 0 AS is_sound
FROM ordered
GROUP BY customer_id
