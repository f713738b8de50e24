-- uses: account_deliveries
SELECT balance_date, account_type, currency, count(*) AS account_count,
    coalesce(sum(balance), 0)::DECIMAL(28, 2) AS total_balance
FROM (
    SELECT *
    FROM (SELECT unnest(generate_series(DATE '2025-11-20', DATE '2026-06-18', INTERVAL 1 DAY))::DATE AS balance_date)
    JOIN account_deliveries ON drop_date <= balance_date
    QUALIFY drop_date = max(drop_date) OVER (PARTITION BY balance_date, account_id)
)
WHERE status IS DISTINCT FROM 'Closed'
GROUP BY ALL
