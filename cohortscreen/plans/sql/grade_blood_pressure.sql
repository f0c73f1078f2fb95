WITH p AS (
  SELECT id,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS s,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS d
  FROM health_records
)
SELECT id AS recordId, 'blood_pressure' AS name,
       CASE WHEN s >= 180 OR d >= 110 THEN 'Hypertensive Crisis'
            WHEN s >= 160 OR d >= 100 THEN 'High Blood Pressure - stage 2'
            WHEN s >= 140 OR d >= 90 THEN 'High Blood Pressure - stage 1'
            WHEN s >= 120 OR d >= 80 THEN 'Prehypertension'
            ELSE 'Normal' END AS status,
       CASE WHEN s >= 180 OR d >= 110 THEN '5/5, from a scale of 1: Normal TO 5: See a doctor immediately'
            WHEN s >= 160 OR d >= 100 THEN '4/5, from a scale of 1: Normal TO 5: See a doctor immediately'
            WHEN s >= 140 OR d >= 90 THEN '3/5, from a scale of 1: Normal TO 5: See a doctor immediately'
            WHEN s >= 120 OR d >= 80 THEN 'Maintain or adopt a healthy lifestyle!'
            ELSE 'Stay healthy!' END AS interpretation
FROM p
