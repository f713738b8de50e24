-- uses: all_deliveries
SELECT feed, drop_date,
    count(*) FILTER (change = 'new') AS new_keys,
    count(*) FILTER (change = 'changed') AS changed_keys,
    count(*) FILTER (change = 'unchanged') AS unchanged_keys,
    (SELECT count(*) FROM all_deliveries e WHERE e.feed = d.feed AND e.drop_date < d.drop_date AND e.change = 'new')
        - count(*) FILTER (change <> 'new') AS missing_keys
FROM all_deliveries d
GROUP BY feed, drop_date
