-- uses: timed_transfers, transaction_labels
WITH RECURSIVE legs AS (SELECT * FROM timed_transfers WHERE amount > 50000),
tainted AS (
    SELECT * FROM legs WHERE transaction_id IN (SELECT transaction_id FROM transaction_labels WHERE label = 1)
    UNION
    SELECT onward.* FROM tainted t JOIN legs onward ON onward.account_from = t.account_to AND onward.sent_at > t.sent_at
)
SELECT account_to AS account_id, min(sent_at) AS reached_at,
    first(transaction_id ORDER BY sent_at, transaction_id) AS via_transaction,
    count(*) AS tainted_count, sum(amount)::DECIMAL(28, 2) AS tainted_amount
FROM tainted
GROUP BY account_to
