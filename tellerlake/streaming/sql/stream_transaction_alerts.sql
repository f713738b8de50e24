-- uses: transaction_deliveries, owner_of_account, current_customers, alert_rules
SELECT transaction_id, alert_type, severity, t.drop_date AS raised_on, account_from AS account_id, o.customer_id, amount
FROM transaction_deliveries t
LEFT JOIN owner_of_account o ON o.account_id = account_from
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
JOIN alert_rules ON amount >= least_amount AND (least_risk IS NULL OR risk_score >= least_risk)
QUALIFY t.drop_date = min(t.drop_date) OVER (PARTITION BY transaction_id, alert_type)
