-- uses: timed_transfers
SELECT r.transaction_id, r.account_to AS account_id, r.sent_at AS received_at, r.amount,
    count(*) AS out_count, sum(o.amount)::DECIMAL(28, 2) AS out_amount
FROM timed_transfers r
JOIN timed_transfers o
    ON o.account_from = r.account_to AND o.sent_at > r.sent_at AND o.sent_at <= r.sent_at + INTERVAL 24 HOUR
WHERE r.amount > 50000
GROUP BY r.transaction_id, r.account_to, r.sent_at, r.amount
HAVING sum(o.amount) * 10 >= r.amount::DECIMAL(28, 2) * 9
