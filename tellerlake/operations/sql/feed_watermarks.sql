-- uses: listed_files
WITH files AS (
    SELECT DISTINCT table_name, file_date,
        filename IN (SELECT filename FROM file_status_events WHERE status = 'success') AS is_done
    FROM listed_files
    WHERE file_date IS NOT NULL
),
open_days AS (
    SELECT table_name, unnest([file_date, file_date + 1]) AS open_day FROM files
    EXCEPT
    SELECT table_name, file_date FROM files WHERE is_done
)
SELECT *, strftime(next_run_date, '%Y%m%d') AS next_folder
FROM (
    SELECT table_name, min(file_date) AS first_date, max(file_date) AS last_date,
        count(*) FILTER (NOT is_done) AS pending_files,
        (SELECT min(open_day) FROM open_days o WHERE o.table_name = f.table_name) AS next_run_date
    FROM files f
    GROUP BY table_name
)
