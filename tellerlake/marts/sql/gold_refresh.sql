-- uses: daily_account_summary, customer_risk_profile, monthly_customer_metrics
-- uses: high_risk_entities, transaction_monitoring, transaction_alerts
SELECT table_name, row_count, amount_total::DECIMAL(28, 2) AS amount_total
FROM (
    SELECT 'daily_account_summary', count(*), sum(total_amount) FROM daily_account_summary
    UNION ALL SELECT 'customer_risk_profile', count(*), sum(total_volume) FROM customer_risk_profile
    UNION ALL SELECT 'monthly_customer_metrics', count(*), sum(total_volume) FROM monthly_customer_metrics
    UNION ALL SELECT 'high_risk_entities', count(*), sum(total_volume_30d) FROM high_risk_entities
    UNION ALL SELECT 'transaction_monitoring', count(*), sum(amount) FROM transaction_monitoring
    UNION ALL SELECT 'transaction_alerts', count(*), NULL FROM transaction_alerts
) AS totals(table_name, row_count, amount_total)
