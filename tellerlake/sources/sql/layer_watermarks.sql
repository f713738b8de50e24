SELECT layer_name, min(try_strptime(replace(run_date, '-', ''), '%Y%m%d')::DATE) AS watermark
FROM layer_control
WHERE regexp_full_match(run_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND run_date NOT LIKE '0000%'
GROUP BY layer_name
