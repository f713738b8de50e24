SELECT
    customer_id1, customer_id2, relationship_type,
    CASE WHEN regexp_full_match(start_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date NOT LIKE '0000%'
        THEN try_strptime(replace(start_date, '-', ''), '%Y%m%d')::DATE END AS start_date,
    md5(customer_id1 || ',' || customer_id2) AS hash_pk,
    md5(concat_ws(',', relationship_type, r.start_date)) AS hash_diff,
    drop_date
FROM raw_customer_customer r
QUALIFY row_number() OVER (
    PARTITION BY customer_id1, customer_id2, drop_date ORDER BY hash_diff DESC, relationship_type DESC NULLS LAST
) = 1
