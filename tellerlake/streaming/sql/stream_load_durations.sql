-- uses: file_calls
SELECT run_id, filename,
    CASE WHEN u.event_id IS NULL THEN 'open' WHEN i.event_id IS NULL THEN 'orphan' ELSE 'ended' END AS state,
    i.called_at AS started_at, u.called_at AS ended_at, u.status AS last_status,
    date_diff('second', i.called_at, u.called_at) AS duration_seconds
FROM (
    SELECT * FROM file_calls WHERE kind = 'insert' QUALIFY event_id = min(event_id) OVER (PARTITION BY run_id, filename)
) i
FULL JOIN (
    SELECT * FROM file_calls WHERE kind = 'update' QUALIFY event_id = max(event_id) OVER (PARTITION BY run_id, filename)
) u USING (run_id, filename)
