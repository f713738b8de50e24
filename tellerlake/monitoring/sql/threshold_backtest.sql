-- uses: enrich_transactions, transaction_labels
WITH judged AS (SELECT * FROM enrich_transactions LEFT JOIN transaction_labels USING (transaction_id)),
trials AS (
    SELECT amount_threshold, unnest([0, 40, 60, 80]) AS risk_threshold
    FROM (SELECT unnest([25000, 50000, 100000]) AS amount_threshold)
)
SELECT amount_threshold, risk_threshold, count(transaction_id) AS flagged_count, count(label) AS reviewed_count,
    count(*) FILTER (label = 1) AS confirmed_count,
    count(*) FILTER (label = 1) / nullif(count(label), 0) AS precision_rate,
    count(*) FILTER (label = 1) / (SELECT nullif(count(*), 0) FROM judged WHERE label = 1) AS recall_rate
FROM trials LEFT JOIN judged ON amount > amount_threshold AND risk_score >= risk_threshold
GROUP BY amount_threshold, risk_threshold
