SELECT CAST(patients AS BIGINT) AS patients, CAST(confirmed AS BIGINT) AS confirmed,
       CASE WHEN patients = 0 THEN CAST(0 AS FLOAT) ELSE CAST(CAST(confirmed AS FLOAT) / CAST(patients AS FLOAT) AS FLOAT) END AS ratio
FROM {{_saved_outcomes}}
