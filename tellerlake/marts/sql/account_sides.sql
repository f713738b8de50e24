-- uses: enrich_transactions
-- Each transaction once for every distinct account on its two sides.
SELECT *, account_from AS account_id, account_to AS counterparty,
    if(account_from = account_to, 'self', 'out') AS direction
FROM enrich_transactions
WHERE account_from IS NOT NULL
UNION ALL
SELECT *, account_to, account_from, 'in'
FROM enrich_transactions
WHERE account_to IS NOT NULL AND account_to IS DISTINCT FROM account_from
