-- uses: link_deliveries
SELECT *,
    coalesce(list_position(['Primary Owner', 'Joint Owner', 'Authorized', 'Beneficiary'], relationship_type), 5)
        AS role_rank
FROM link_deliveries
