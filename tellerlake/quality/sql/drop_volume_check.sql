-- uses: all_rows, feed_names
WITH calendar AS (
    SELECT unnest(generate_series(min(drop_date), max(drop_date), INTERVAL 1 DAY))::DATE AS drop_date FROM all_rows
), sizes AS (
    SELECT feed, drop_date, count(key1) AS row_count,
        count(DISTINCT (key1, key2)) FILTER (key1 IS NOT NULL) AS key_count,
        feed <> 'transactions' AND drop_date IN ('2025-11-20', '2026-02-01', '2026-04-01', '2026-06-18') AS is_snapshot
    FROM calendar CROSS JOIN feed_names LEFT JOIN all_rows USING (feed, drop_date)
    GROUP BY feed, drop_date
), usual AS (
    SELECT feed, drop_date, quantile_disc(key_count, 0.5) AS usual_keys
    FROM (
        SELECT own.feed, own.drop_date, earlier.key_count
        FROM sizes own JOIN sizes earlier USING (feed, is_snapshot)
        WHERE earlier.drop_date < own.drop_date AND earlier.row_count > 0
        QUALIFY row_number() OVER (PARTITION BY own.feed, own.drop_date ORDER BY earlier.drop_date DESC)
            <= if(is_snapshot, 1, 7)
    )
    GROUP BY feed, drop_date
)
SELECT feed, drop_date, row_count, key_count, usual_keys,
    CASE WHEN row_count = 0 THEN 'absent' WHEN row_count >= 2 * key_count THEN 'doubled'
        WHEN 2 * key_count < usual_keys THEN 'shortfall' WHEN key_count > 2 * usual_keys THEN 'swollen'
        ELSE 'ok' END AS verdict
FROM sizes LEFT JOIN usual USING (feed, drop_date)
