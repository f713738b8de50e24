SELECT transaction_id, is_suspicious_flag AS label
FROM txn_reviews
WHERE is_suspicious_flag IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
