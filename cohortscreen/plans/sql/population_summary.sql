WITH o AS (SELECT * FROM {{_saved_outcomes}}),
r AS (
  SELECT CASE WHEN patients = 0 THEN CAST(0 AS FLOAT) ELSE CAST(CAST(high_blood_pressure AS FLOAT) / CAST(patients AS FLOAT) AS FLOAT) END AS a,
         CASE WHEN patients = 0 THEN CAST(0 AS FLOAT) ELSE CAST(CAST(high_cholesterol AS FLOAT) / CAST(patients AS FLOAT) AS FLOAT) END AS b,
         CASE WHEN patients = 0 THEN CAST(0 AS FLOAT) ELSE CAST(CAST(confirmed AS FLOAT) / CAST(patients AS FLOAT) AS FLOAT) END AS c,
         CASE WHEN patients = 0 THEN CAST(0 AS FLOAT) ELSE CAST(CAST(healthy AS FLOAT) / CAST(patients AS FLOAT) AS FLOAT) END AS d
  FROM o
), p AS (
  SELECT CAST(floor(CAST(CAST(a * CAST(100 AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS high_blood_pressure_pct,
         CAST(floor(CAST(CAST(b * CAST(100 AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS high_cholesterol_pct,
         CAST(floor(CAST(CAST(c * CAST(100 AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS diabetes_pct,
         CAST(floor(CAST(CAST(d * CAST(100 AS FLOAT) AS FLOAT) AS DOUBLE) + 0.5) AS INTEGER) AS healthy_pct
  FROM r
)
SELECT *,
       repeat('*', 42) || chr(10) ||
       'Patients with High Blood Pressure: ' || high_blood_pressure_pct || '%' || chr(10) ||
       'Patients with High Cholesterol: ' || high_cholesterol_pct || '%' || chr(10) ||
       'Patients with Diabetes: ' || diabetes_pct || '%' || chr(10) ||
       repeat('*', 42) || chr(10) ||
       'Healthy Patients: ' || healthy_pct || '%' || chr(10) ||
       repeat('*', 42) || chr(10) AS report
FROM p
