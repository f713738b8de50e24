SELECT file_path, filename, size_bytes, count(DISTINCT run_id) AS attempts,
    count(DISTINCT run_id) FILTER (status = 'failed') AS failed_attempts
FROM landing_files LEFT JOIN file_status_events USING (filename)
GROUP BY ALL
HAVING count(*) FILTER (status = 'success') = 0
