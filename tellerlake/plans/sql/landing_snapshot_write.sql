-- uses: all_rows
SELECT filename, strftime(drop_date, '%Y%m%d') AS folder, feed, drop_date AS file_date,
    count(*) AS row_count, count(DISTINCT (key1, key2)) AS key_count
FROM all_rows
GROUP BY ALL
