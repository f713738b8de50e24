-- uses: current_transactions
WITH pieces AS (SELECT * FROM current_transactions WHERE amount > 25000 AND amount <= 50000)
SELECT account_id, window_end, count(*) AS piece_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT account_to) AS receiver_count
FROM (SELECT DISTINCT account_from AS account_id, transaction_date AS window_end FROM pieces)
JOIN pieces ON account_from = account_id AND transaction_date BETWEEN window_end - 2 AND window_end
GROUP BY ALL
HAVING count(*) >= 3 AND sum(amount) >= 100000
