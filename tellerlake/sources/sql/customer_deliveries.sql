SELECT DISTINCT
    customer_id, full_name, date_of_birth, nationality, occupation, risk_score,
    CASE WHEN regexp_full_match(record_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND record_date NOT LIKE '0000%'
        THEN try_strptime(replace(record_date, '-', ''), '%Y%m%d')::DATE END AS record_date,
    md5(customer_id) AS hash_pk,
    md5(concat_ws(',', full_name, date_of_birth, nationality, occupation, risk_score, c.record_date)) AS hash_diff,
    drop_date
FROM raw_customers c
