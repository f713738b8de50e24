SELECT account_id, account_type, currency, open_date, status, balance, record_date,
    md5(account_id) AS hash_pk,
    md5(concat_ws(',', account_type, currency, open_date, status, balance, record_date)) AS hash_diff,
    DATE '2026-06-18' AS rec_start, DATE '9999-12-31' AS rec_end, true AS is_active
FROM (SELECT * REPLACE (try_cast(balance::VARCHAR AS DECIMAL(18, 2)) AS balance) FROM raw_accounts)
