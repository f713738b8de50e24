WITH cleaned AS (
    SELECT event_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE (event_id)), 'NULL'), 'None'), '') FROM run_log_events
),
calls AS (
    SELECT * REPLACE (regexp_replace(object_name, '^[^.]*\.', '') AS object_name),
        CASE WHEN regexp_full_match(event_time, '[0-9]{8}_[0-9]{6}') AND event_time NOT LIKE '0000%'
            THEN try_strptime(event_time, '%Y%m%d_%H%M%S') END AS called_at
    FROM cleaned
)
SELECT s.event_id, s.run_id, s.called_at AS run_start_time, e.called_at AS run_end_time,
    s.schema_name, s.object_name, s.start_date, s.end_date, s.filename,
    if(regexp_full_match(e.inserted_records, '-?[0-9]+'), try_cast(e.inserted_records AS BIGINT), NULL)
        AS inserted_records,
    if(regexp_full_match(e.updated_records, '-?[0-9]+'), try_cast(e.updated_records AS BIGINT), NULL)
        AS updated_records,
    e.comments
FROM (SELECT * FROM calls WHERE lower(event_type) = 'start') s
LEFT JOIN (SELECT * FROM calls WHERE lower(event_type) = 'end') e
    ON e.event_id > s.event_id
    AND (e.run_id, e.schema_name, e.object_name, e.start_date, e.end_date, e.filename)
        IS NOT DISTINCT FROM (s.run_id, s.schema_name, s.object_name, s.start_date, s.end_date, s.filename)
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.event_id DESC) = 1
