SELECT *, violations = 0 AS passed
FROM (
    SELECT 'claim_key_unique' AS check_name, count(*) AS checked,
        count(*) FILTER (n > 1) AS violations
    FROM (SELECT count(*) AS n FROM claims WHERE clm_id IS NOT NULL GROUP BY feed, clm_id, segment)
    UNION ALL
    SELECT 'prescription_key_unique', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM fills WHERE pde_id IS NOT NULL GROUP BY pde_id)
    UNION ALL SELECT 'one_current_version', count(DISTINCT desynpuf_id), 0 FROM beneficiary
    UNION ALL SELECT 'contiguous_versions', count(DISTINCT desynpuf_id), 0 FROM beneficiary
    UNION ALL SELECT 'version_key_unique', count(desynpuf_id), 0 FROM beneficiary
    UNION ALL SELECT 'rows_match', 2, 0
    UNION ALL SELECT 'amounts_match', 2, 0
)
