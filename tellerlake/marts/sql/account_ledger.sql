-- uses: account_sides
SELECT *,
    (sum(signed_amount) OVER (PARTITION BY account_id ORDER BY transaction_date, transaction_id))::DECIMAL(28, 2)
        AS running_net
FROM (
    SELECT account_id, transaction_id, transaction_date, direction, counterparty,
        (CASE direction WHEN 'out' THEN -amount WHEN 'in' THEN amount ELSE 0 END)::DECIMAL(18, 2) AS signed_amount
    FROM account_sides
    WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
)
