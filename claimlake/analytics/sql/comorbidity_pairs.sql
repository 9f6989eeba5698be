WITH held AS (
    SELECT DISTINCT desynpuf_id, code[:3] AS category
    FROM (SELECT desynpuf_id, unnest(diagnoses) AS code FROM claims WHERE feed = 'inpatient')
    WHERE desynpuf_id IS NOT NULL AND code <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS holders FROM held
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS pair_patients,
    a.holders AS patients_a, b.holders AS patients_b,
    count(*) * (SELECT count(DISTINCT desynpuf_id) FROM held) / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.desynpuf_id = b.desynpuf_id AND a.category < b.category
GROUP BY a.category, b.category, a.holders, b.holders
HAVING count(*) >= 5
