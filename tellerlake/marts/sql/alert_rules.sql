-- An amount triggers a rule from least_amount on, if the sender's risk score reaches least_risk where one is set.
SELECT * FROM (VALUES
    ('HIGH_VALUE', 'Medium', 50000.01, NULL, 'exceeds 50000'),
    ('VERY_HIGH_VALUE', 'Critical', 100000.00, NULL, 'reaches 100000'),
    ('HIGH_RISK_SENDER', 'High', 50000.01, 80, 'exceeds 50000 and its sender''s risk reaches 80')
) AS rules(alert_type, severity, least_amount, least_risk, explanation)
