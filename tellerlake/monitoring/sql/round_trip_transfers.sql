-- uses: timed_transfers
WITH legs AS (SELECT * FROM timed_transfers WHERE amount > 50000)
SELECT ab.transaction_id, ab.account_from AS account_id, ab.sent_at AS started_at, ab.amount,
    count(*) AS trip_count, min(ca.sent_at) AS first_return_at
FROM legs ab
JOIN legs bc ON bc.account_from = ab.account_to AND bc.sent_at > ab.sent_at
JOIN legs ca ON ca.account_from = bc.account_to AND ca.account_to = ab.account_from AND ca.sent_at > bc.sent_at
WHERE ca.sent_at <= ab.sent_at + INTERVAL 168 HOUR
GROUP BY ALL
