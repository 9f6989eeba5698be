WITH RECURSIVE held AS (
    SELECT DISTINCT clm_id, code
    FROM (SELECT clm_id, unnest(diagnoses) AS code FROM claims WHERE feed = 'inpatient')
    WHERE clm_id IS NOT NULL AND code <> ''
), sets AS (
    SELECT clm_id, []::TEXT[] AS members, '' AS last_code, count(*) OVER () AS all_claims
    FROM (SELECT DISTINCT clm_id FROM held)
    UNION ALL
    SELECT sets.clm_id, list_append(members, code), code, all_claims
    FROM sets JOIN held ON held.clm_id = sets.clm_id AND code > last_code
    QUALIFY count(*) OVER (PARTITION BY members, code) >= greatest(5, all_claims * 0.002)
)
SELECT array_to_string(members, '|') AS codes, len(members)::INT AS set_size,
    count(*) AS claim_count, count(*) / all_claims AS support
FROM sets
WHERE len(members) > 0
GROUP BY members, all_claims
