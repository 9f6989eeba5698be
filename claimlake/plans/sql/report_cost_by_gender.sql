SELECT gender, count(*) AS patient_count, sum(cost)::DOUBLE / count(*) AS avg_cost
FROM patients
GROUP BY gender
