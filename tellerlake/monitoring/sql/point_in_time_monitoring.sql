-- uses: enrich_transactions, ranked_links, customer_deliveries
WITH links_then AS (
    SELECT t.*, customer_id AS customer_then, role_rank
    FROM enrich_transactions t LEFT JOIN ranked_links ON account_id = account_from AND drop_date <= transaction_date
    WHERE amount > 50000 AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, customer_id ORDER BY drop_date DESC) = 1
),
owners_then AS (
    SELECT * FROM links_then
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY role_rank, customer_then) = 1
)
SELECT transaction_id, transaction_date, amount, customer_then, c.risk_score AS risk_then,
    coalesce(amount >= 100000 OR c.risk_score >= 80, false) AS suspicious_then,
    customer_from AS customer_now, t.risk_score AS risk_now, is_suspicious AS suspicious_now
FROM owners_then t LEFT JOIN customer_deliveries c ON customer_id = customer_then AND drop_date <= transaction_date
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY drop_date DESC) = 1
