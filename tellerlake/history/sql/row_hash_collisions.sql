WITH hashed AS (
    SELECT DISTINCT customer_id, drop_date,
        [full_name, date_of_birth::VARCHAR, nationality, occupation, risk_score::VARCHAR, record_date] AS texts,
        md5(concat_ws(',', full_name, date_of_birth, nationality, occupation, risk_score, record_date)) AS hash_diff,
        md5(array_to_string([coalesce(text, chr(1)) FOR text IN texts], chr(31))) AS strict_hash
    FROM raw_customers
)
SELECT customer_id, drop_date, lag(drop_date) OVER w AS previous_drop_date, hash_diff, strict_hash,
    lag(strict_hash) OVER w AS previous_strict_hash
FROM hashed
WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date)
QUALIFY hash_diff = lag(hash_diff) OVER w AND texts IS DISTINCT FROM lag(texts) OVER w
