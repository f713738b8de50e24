-- uses: current_links
SELECT account_id, customer_id, relationship_type, count(*) OVER (PARTITION BY account_id) AS link_count
FROM current_links
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY role_rank, customer_id) = 1
