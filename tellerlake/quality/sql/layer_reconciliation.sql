-- uses: transaction_rows
SELECT drop_date, fate, count(*) AS row_count, coalesce(sum(cents), 0)::DECIMAL(28, 2) AS amount_total
FROM (
    SELECT drop_date, cents,
        CASE WHEN row_number() OVER (PARTITION BY transaction_id, drop_date) > 1 THEN 'repeat'
            WHEN drop_date < max(drop_date) OVER (PARTITION BY transaction_id) THEN 'superseded'
            WHEN booked_on IS NULL THEN 'bad_date'
            WHEN account_from IN (SELECT account_id FROM raw_accounts) THEN 'reportable'
            ELSE 'unknown_account' END AS fate
    FROM transaction_rows
)
GROUP BY ALL
