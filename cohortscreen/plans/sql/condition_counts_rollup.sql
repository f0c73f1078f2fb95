SELECT region, gender, CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE high_blood_pressure) AS BIGINT) AS high_blood_pressure,
       CAST(count(*) FILTER (WHERE high_cholesterol) AS BIGINT) AS high_cholesterol,
       CAST(count(*) FILTER (WHERE confirmed_diabetes) AS BIGINT) AS diabetes,
       CAST(count(*) FILTER (WHERE healthy) AS BIGINT) AS healthy
FROM {{_patient_flags}}
GROUP BY ROLLUP (region, gender)
