SELECT DISTINCT
    account_id, customer_id, relationship_type,
    CASE WHEN regexp_full_match(start_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date NOT LIKE '0000%'
        THEN try_strptime(replace(start_date, '-', ''), '%Y%m%d')::DATE END AS start_date,
    md5(account_id || ',' || customer_id) AS hash_pk,
    md5(concat_ws(',', relationship_type, l.start_date)) AS hash_diff,
    drop_date
FROM raw_account_customer l
