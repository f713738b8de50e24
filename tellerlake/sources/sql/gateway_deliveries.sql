SELECT DISTINCT payment_id,
    CASE WHEN regexp_full_match(g.transaction_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND g.transaction_date NOT LIKE '0000%'
        THEN try_strptime(replace(g.transaction_date, '-', ''), '%Y%m%d')::DATE END AS transaction_date,
    CASE WHEN regexp_full_match(g.transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND g.transaction_timestamp NOT LIKE '0000%'
        THEN try_strptime(g.transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS transaction_timestamp,
    account_from, account_to, try_cast(g.amount::VARCHAR AS DECIMAL(18, 2)) AS amount, currency, is_instant, settled_on,
    md5(payment_id::VARCHAR) AS hash_pk,
    md5(concat_ws(',', g.transaction_date, g.transaction_timestamp, account_from, account_to,
        try_cast(g.amount::VARCHAR AS DECIMAL(18, 2)), currency, is_instant, settled_on)) AS hash_diff,
    drop_date
FROM gateway_payments g
