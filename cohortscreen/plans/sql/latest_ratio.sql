WITH o AS (SELECT * FROM {{_saved_outcomes}}),
t AS (SELECT 'high_blood_pressure' AS predicate, high_blood_pressure AS matching, patients FROM o
      UNION ALL SELECT 'high_cholesterol', high_cholesterol, patients FROM o
      UNION ALL SELECT 'healthy', healthy, patients FROM o)
SELECT predicate, CAST(matching AS BIGINT) AS matching, CAST(patients AS BIGINT) AS patients,
       CASE WHEN patients = 0 THEN CAST(0 AS FLOAT) ELSE CAST(CAST(matching AS FLOAT) / CAST(patients AS FLOAT) AS FLOAT) END AS ratio
FROM t
