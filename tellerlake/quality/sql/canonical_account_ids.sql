WITH spellings AS (
    SELECT raw_id, count(*) AS uses, trim(raw_id, ' ') AS stripped, ltrim(stripped[4:], '0') AS digits
    FROM (SELECT unnest([account_from, account_to]) AS raw_id FROM raw_transactions)
    WHERE raw_id IS NOT NULL
    GROUP BY raw_id
),
mapped AS (
    SELECT raw_id,
        CASE WHEN regexp_full_match(stripped, '[Aa][Cc][Cc][0-9]+')
            THEN 'ACC' || repeat('0', 9 - length(digits)) || digits END AS canonical_id,
        uses
    FROM spellings
)
SELECT *, EXISTS (SELECT 1 FROM raw_accounts WHERE account_id = canonical_id) AS is_known FROM mapped
