SELECT id, patientId, timestamp,
       CASE WHEN s >= 180 OR d >= 110 THEN 'Hypertensive Crisis'
            WHEN s >= 160 OR d >= 100 THEN 'High Blood Pressure - stage 2'
            WHEN s >= 140 OR d >= 90 THEN 'High Blood Pressure - stage 1'
            WHEN s >= 120 OR d >= 80 THEN 'Prehypertension' ELSE 'Normal' END AS status,
       CASE WHEN s >= 180 OR d >= 110 THEN 5 WHEN s >= 160 OR d >= 100 THEN 4 WHEN s >= 140 OR d >= 90 THEN 3
            WHEN s >= 120 OR d >= 80 THEN 2 ELSE 1 END AS severity
FROM (SELECT *, CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS s,
                CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS d
      FROM health_records)
