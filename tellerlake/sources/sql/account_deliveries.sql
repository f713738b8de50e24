SELECT DISTINCT
    account_id, account_type, currency, open_date, status, balance,
    CASE WHEN regexp_full_match(record_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}') AND record_date NOT LIKE '0000%'
        THEN try_strptime(replace(record_date, '-', ''), '%Y%m%d')::DATE END AS record_date,
    md5(account_id) AS hash_pk,
    md5(concat_ws(',', account_type, currency, open_date, status, balance, a.record_date)) AS hash_diff,
    drop_date
FROM (SELECT * REPLACE (try_cast(balance::VARCHAR AS DECIMAL(18, 2)) AS balance) FROM raw_accounts) a
