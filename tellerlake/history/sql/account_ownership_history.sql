-- uses: ranked_links
WITH links_by_day AS (
    SELECT l.*, d.drop_date AS rec_start
    FROM (SELECT DISTINCT account_id, drop_date FROM ranked_links) d
    JOIN ranked_links l ON l.account_id = d.account_id AND l.drop_date <= d.drop_date
    QUALIFY l.drop_date = max(l.drop_date) OVER (PARTITION BY l.account_id, customer_id, d.drop_date)
),
owners AS (
    SELECT * FROM links_by_day
    QUALIFY row_number() OVER (PARTITION BY account_id, rec_start ORDER BY role_rank, customer_id) = 1
)
SELECT account_id, customer_id, rec_start,
    coalesce(lead(rec_start) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(rec_start) OVER w IS NULL AS is_active
FROM (
    SELECT * FROM owners
    QUALIFY customer_id IS DISTINCT FROM lag(customer_id) OVER (PARTITION BY account_id ORDER BY rec_start)
)
WINDOW w AS (PARTITION BY account_id ORDER BY rec_start)
