-- uses: file_calls
SELECT i.event_id, i.run_id, i.filename, i.called_at AS run_start_time,
    if(u.event_id IS NULL, 'In-Progress', u.status) AS run_status
FROM file_calls i
LEFT JOIN file_calls u
    ON u.kind = 'update' AND u.run_id = i.run_id AND u.filename = i.filename AND u.event_id > i.event_id
WHERE i.kind = 'insert'
QUALIFY row_number() OVER (PARTITION BY i.event_id ORDER BY u.event_id DESC) = 1
