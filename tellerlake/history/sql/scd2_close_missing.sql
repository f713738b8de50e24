-- uses: link_deliveries
-- Each key is looked at on every day on which it was delivered, and in every later full snapshot.
WITH snapshots AS (
    SELECT DISTINCT drop_date AS taken_on FROM link_deliveries
    WHERE drop_date IN (DATE '2025-11-20', DATE '2026-02-01', DATE '2026-04-01', DATE '2026-06-18')
),
occasions AS (
    SELECT account_id, customer_id, drop_date FROM link_deliveries
    UNION
    SELECT account_id, customer_id, taken_on FROM link_deliveries JOIN snapshots ON taken_on > drop_date
),
turns AS (
    SELECT account_id, customer_id, drop_date, relationship_type, hash_pk IS NOT NULL AS is_present,
        (is_present, relationship_type) AS state
    FROM occasions LEFT JOIN link_deliveries USING (account_id, customer_id, drop_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id, customer_id ORDER BY drop_date)
)
SELECT account_id, customer_id, relationship_type, drop_date AS rec_start,
    coalesce(lead(drop_date) OVER w - 1, DATE '9999-12-31') AS rec_end, lead(drop_date) OVER w IS NULL AS is_active,
    CASE lead(is_present) OVER w WHEN true THEN 'changed' WHEN false THEN 'missing' END AS end_reason
FROM turns
WINDOW w AS (PARTITION BY account_id, customer_id ORDER BY drop_date)
QUALIFY is_present
