-- uses: enrich_transactions, alert_rules
SELECT md5(transaction_id || '#' || alert_type) AS alert_id, transaction_id, customer_from AS customer_id,
    account_from AS account_id, alert_type, severity, transaction_date AS alert_date,
    'Amount ' || amount || ' ' || explanation AS description, 'New' AS status
FROM enrich_transactions
JOIN alert_rules ON amount >= least_amount AND (least_risk IS NULL OR risk_score >= least_risk)
