SELECT *, lower(event_type) AS kind,
    CASE WHEN regexp_full_match(event_time, '[0-9]{8}_[0-9]{6}') AND event_time NOT LIKE '0000%'
        THEN try_strptime(event_time, '%Y%m%d_%H%M%S') END AS called_at
FROM file_status_events
