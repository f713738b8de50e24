-- uses: enrich_transactions
WITH volumes AS (
    SELECT customer_from AS customer_id, account_to, count(*) AS txn_count, sum(amount)::DECIMAL(28, 2) AS volume,
        (sum(sum(amount)) OVER (PARTITION BY customer_from) * 100)::HUGEINT AS all_cents
    FROM enrich_transactions
    WHERE customer_from IS NOT NULL AND account_to IS NOT NULL AND amount > 0
    GROUP BY customer_from, account_to
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY volume DESC, account_to))::INT AS counterparty_rank,
    account_to, txn_count, volume,
    ((((volume * 100)::HUGEINT * 20000 + all_cents) // (2 * all_cents))::INT * 0.01)::DECIMAL(5, 2) AS share_pct
FROM volumes
QUALIFY counterparty_rank <= 5
