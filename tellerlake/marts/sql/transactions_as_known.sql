-- uses: transaction_deliveries, ranked_links, customer_deliveries
-- Transactions with their senders, as they were known from only the drops before each cutoff.
WITH cutoffs AS (SELECT unnest([DATE '2026-05-19', DATE '2026-06-01', DATE '2026-06-19']) AS cutoff),
payments AS (
    SELECT * FROM cutoffs JOIN transaction_deliveries ON drop_date < cutoff
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY cutoff, transaction_id)
),
links AS (
    SELECT * FROM cutoffs JOIN ranked_links ON drop_date < cutoff
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY cutoff, account_id, customer_id)
),
owners AS (
    SELECT cutoff, account_id AS account_from, customer_id FROM links
    QUALIFY row_number() OVER (PARTITION BY cutoff, account_id ORDER BY role_rank, customer_id) = 1
),
people AS (
    SELECT cutoff, customer_id, risk_score, true AS is_known FROM cutoffs JOIN customer_deliveries ON drop_date < cutoff
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY cutoff, customer_id)
)
SELECT cutoff, transaction_id, transaction_date, amount, customer_id, risk_score, is_known
FROM payments LEFT JOIN owners USING (cutoff, account_from) LEFT JOIN people USING (cutoff, customer_id)
