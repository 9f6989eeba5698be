SELECT coalesce(p.gender, 'All') AS gender, coalesce(p.race, 'All') AS race,
    coalesce(p.age_band, 'All') AS age_band, count(*) AS patient_count,
    sum(cost)::DOUBLE AS total_cost, sum(cost)::DOUBLE / count(*) AS avg_cost
FROM patients p
GROUP BY CUBE (p.gender, p.race, p.age_band)
HAVING count(*) > 0
