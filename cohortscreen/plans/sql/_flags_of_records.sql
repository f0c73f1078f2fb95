SELECT patientId, id, timestamp,
       (s >= 140 OR d >= 90) AS high_blood_pressure,
       (cholesterol.total >= 240 AND cholesterol.ldl >= 160 AND cholesterol.hdl <= 40 AND cholesterol.triglycerides >= 200) AS high_cholesterol,
       (s < 120 AND d < 80 AND cholesterol.total <= 200 AND cholesterol.ldl <= 100 AND cholesterol.hdl > 40
        AND cholesterol.triglycerides <= 150 AND glucoseLvl <= 99) AS healthy,
       glucoseLvl >= 126 AS positive
FROM (SELECT *, CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS s,
                CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS d
      FROM health_records)
