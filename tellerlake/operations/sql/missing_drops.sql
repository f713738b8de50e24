-- uses: listed_files
WITH missed AS (
    SELECT table_name, unnest(generate_series(DATE '2026-06-05', DATE '2026-06-18', INTERVAL 1 DAY))::DATE AS owed_on
    FROM (SELECT DISTINCT table_name FROM listed_files WHERE table_name IS NOT NULL)
    EXCEPT
    SELECT table_name, file_date FROM listed_files
)
SELECT table_name, min(owed_on) AS gap_start, max(owed_on) AS gap_end, count(*)::INT AS missing_days
FROM (SELECT *, owed_on - (row_number() OVER (PARTITION BY table_name ORDER BY owed_on))::INT AS stretch FROM missed)
GROUP BY table_name, stretch
