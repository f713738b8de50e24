-- uses: all_rows
SELECT feed, drop_date, key1, key2, count(*) AS row_count, count(DISTINCT content) AS variant_count
FROM all_rows
GROUP BY ALL
HAVING count(*) > 1
