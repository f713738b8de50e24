-- uses: transaction_alerts, transactions_as_known, alert_rules, review_statuses
WITH earlier AS (
    SELECT transaction_id, alert_type, true AS is_stored
    FROM transactions_as_known
    JOIN alert_rules ON amount >= least_amount AND (least_risk IS NULL OR risk_score >= least_risk)
    WHERE cutoff = DATE '2026-06-01'
),
present AS (SELECT transaction_id, alert_type, true AS holds_now FROM transaction_alerts)
SELECT md5(transaction_id || '#' || alert_type) AS alert_id, transaction_id, alert_type,
    CASE WHEN is_stored AND holds_now THEN 'kept' WHEN holds_now THEN 'inserted' ELSE 'withdrawn' END AS merge_result,
    coalesce(review_status, 'New') AS status
FROM earlier
FULL JOIN present USING (transaction_id, alert_type)
LEFT JOIN review_statuses USING (transaction_id)
