WITH flags AS (
    SELECT unnest([
        'sp_alzhdmta', 'sp_chf', 'sp_chrnkidn', 'sp_cncr', 'sp_copd', 'sp_depressn',
        'sp_diabetes', 'sp_ischmcht', 'sp_osteoprs', 'sp_ra_oa', 'sp_strketia'
    ]) AS flag
), held AS (
    SELECT a.flag AS condition_a, b.flag AS condition_b, cost
    FROM patients, unnest(conditions) a(flag), unnest(conditions) b(flag)
)
SELECT a.flag AS condition_a, b.flag AS condition_b, count(cost) AS patient_count,
    count(cost) / (SELECT nullif(count(*), 0) FROM patients) AS prevalence,
    sum(cost)::DOUBLE / count(cost) AS avg_cost
FROM flags a
JOIN flags b ON a.flag <= b.flag
LEFT JOIN held ON held.condition_a = a.flag AND held.condition_b = b.flag
GROUP BY a.flag, b.flag
