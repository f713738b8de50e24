-- Every delivered transaction row, with its date, time and amount read strictly.
SELECT *,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND transaction_date NOT LIKE '0000%'
        THEN try_strptime(replace(transaction_date, '-', ''), '%Y%m%d')::DATE END AS booked_on,
    CASE WHEN regexp_full_match(transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND transaction_timestamp NOT LIKE '0000%'
        THEN try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') END AS sent_at,
    try_cast(amount::VARCHAR AS DECIMAL(18, 2)) AS cents
FROM raw_transactions
