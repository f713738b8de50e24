-- uses: transaction_deliveries
WITH counted AS (
    SELECT * FROM (SELECT unnest([DATE '2026-06-17', DATE '2026-06-18']) AS through)
    JOIN transaction_deliveries ON drop_date <= through
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY through, transaction_id)
),
totals AS (
    SELECT through, account_from AS account_id, transaction_date,
        count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total
    FROM counted
    WHERE account_from IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, transaction_date,
    CASE WHEN was.n IS NULL THEN 'insert' WHEN became.n IS NULL THEN 'delete' ELSE 'update' END AS action,
    was.n AS old_count, was.total AS old_amount, became.n AS new_count, became.total AS new_amount
FROM (SELECT * FROM totals WHERE through = DATE '2026-06-17') was
FULL JOIN (SELECT * FROM totals WHERE through = DATE '2026-06-18') became USING (account_id, transaction_date)
WHERE was.n IS DISTINCT FROM became.n OR was.total IS DISTINCT FROM became.total
