-- uses: transaction_rows
SELECT DISTINCT transaction_id, drop_date,
    if(booked_on IS NULL, ['bad_date'], []) || if(cents IS NULL, ['bad_amount'], [])
        || if(coalesce(account_from, '') = '', ['no_sender'], [])
        || if(coalesce(account_to, '') = '', ['no_receiver'], [])
        || if(account_from = account_to AND account_from <> '', ['self_transfer'], [])
        || if(length(description) > 500, ['too_long'], []) AS reasons
FROM transaction_rows
WHERE len(reasons) > 0
