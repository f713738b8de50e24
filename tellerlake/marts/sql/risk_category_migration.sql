-- uses: transactions_as_known
WITH profiles AS (
    SELECT cutoff, customer_id, count(*) FILTER (amount >= 100000 OR (amount > 50000 AND risk_score >= 80)) AS flagged,
        CASE WHEN risk_score >= 80 OR flagged >= 5 THEN 'Very High'
            WHEN risk_score >= 60 OR flagged >= 3 THEN 'High'
            WHEN risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS category
    FROM transactions_as_known
    WHERE is_known AND transaction_date >= cutoff - 30
    GROUP BY cutoff, customer_id, risk_score
)
SELECT coalesce(was.category, 'Absent') AS old_category, coalesce(became.category, 'Absent') AS new_category,
    count(*) AS customer_count
FROM (SELECT * FROM profiles WHERE cutoff = DATE '2026-05-19') was
FULL JOIN (SELECT * FROM profiles WHERE cutoff = DATE '2026-06-19') became USING (customer_id)
GROUP BY ALL
