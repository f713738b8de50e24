-- uses: current_customers, current_accounts, current_links, owner_of_account, related_pairs, enrich_transactions
WITH recent AS (SELECT * FROM enrich_transactions WHERE transaction_date >= DATE '2026-05-20')
SELECT customer_id, full_name, risk_score,
    (SELECT count(*) FROM current_links l WHERE l.customer_id = c.customer_id) AS linked_accounts,
    (SELECT count(*) FROM owner_of_account o WHERE o.customer_id = c.customer_id) AS owned_accounts,
    (SELECT coalesce(sum(balance), 0) FROM owner_of_account o JOIN current_accounts USING (account_id)
        WHERE o.customer_id = c.customer_id)::DECIMAL(28, 2) AS owned_balance,
    (SELECT count(*) FROM related_pairs r WHERE r.customer_id = c.customer_id) AS related_customers,
    (SELECT coalesce(sum(amount), 0) FROM recent WHERE customer_from = customer_id)::DECIMAL(28, 2) AS sent_30d,
    (SELECT coalesce(sum(amount), 0) FROM recent WHERE customer_to = customer_id)::DECIMAL(28, 2) AS received_30d
FROM current_customers c
