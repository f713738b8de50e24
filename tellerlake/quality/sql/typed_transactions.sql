-- uses: transaction_rows
SELECT DISTINCT transaction_id, drop_date, booked_on AS transaction_date, sent_at AS transaction_timestamp,
    cents AS amount,
    if(t.transaction_date IS NOT NULL AND booked_on IS NULL, ['transaction_date'], [])
        || if(t.transaction_timestamp IS NOT NULL AND sent_at IS NULL, ['transaction_timestamp'], [])
        || if(t.amount IS NOT NULL AND cents IS NULL, ['amount'], []) AS failed_casts
FROM transaction_rows t
