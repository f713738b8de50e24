-- uses: transaction_alerts, review_statuses
SELECT severity, coalesce(review_status, 'New') AS status,
    CASE WHEN alert_date IS NULL THEN 'undated'
        WHEN DATE '2026-06-19' - alert_date <= 7 THEN 'up to 7 days'
        WHEN DATE '2026-06-19' - alert_date <= 30 THEN 'up to 30 days'
        WHEN DATE '2026-06-19' - alert_date <= 90 THEN 'up to 90 days'
        ELSE 'older' END AS age,
    count(*) AS alert_count, count(DISTINCT customer_id) AS customer_count, min(alert_date) AS oldest_date
FROM transaction_alerts LEFT JOIN review_statuses USING (transaction_id)
WHERE review_status IS DISTINCT FROM 'Dismissed'
GROUP BY ALL
