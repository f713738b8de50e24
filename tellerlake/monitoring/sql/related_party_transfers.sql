-- uses: enrich_transactions, related_pairs
SELECT customer_from, customer_to, if(customer_from = customer_to, 'same', 'related') AS relation,
    count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (amount > 50000) AS high_value_count
FROM enrich_transactions
WHERE customer_from = customer_to
    OR EXISTS (SELECT 1 FROM related_pairs WHERE customer_id = customer_from AND related_id = customer_to)
GROUP BY ALL
