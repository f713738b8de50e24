SELECT transaction_id, status AS review_status
FROM txn_reviews
WHERE status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1
