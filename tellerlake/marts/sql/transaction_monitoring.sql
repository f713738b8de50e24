-- uses: enrich_transactions, current_transactions
SELECT transaction_id, transaction_date, account_from, account_to, customer_from, customer_to, amount,
    transaction_type, is_suspicious, risk_score,
    if(amount > 50000, ['HIGH_VALUE'], []) || if(amount >= 100000, ['VERY_HIGH_VALUE'], [])
        || if(amount > 50000 AND risk_score >= 80, ['HIGH_RISK_SENDER'], []) AS rule_triggered,
    len(rule_triggered) > 0 AS alert_generated
FROM enrich_transactions
JOIN (SELECT transaction_id, transaction_type FROM current_transactions) USING (transaction_id)
