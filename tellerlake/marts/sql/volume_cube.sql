-- uses: current_transactions
SELECT grouping(year_month, transaction_type, channel)::INT AS rollup_level, year_month, transaction_type, channel,
    count(*) AS txn_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    count(*) FILTER (amount > 50000) AS high_value_count, count(DISTINCT account_from) AS sender_count
FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS year_month FROM current_transactions)
GROUP BY CUBE (year_month, transaction_type, channel)
HAVING count(*) > 0
