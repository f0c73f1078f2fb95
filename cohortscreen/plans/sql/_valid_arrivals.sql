SELECT arrived_at, id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
FROM record_arrivals
WHERE id IS NOT NULL AND patientId IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND region IS NOT NULL
  AND timestamp IS NOT NULL AND glucoseLvl IS NOT NULL AND heartRate IS NOT NULL AND bloodPressure IS NOT NULL
  AND cholesterol.total IS NOT NULL AND cholesterol.ldl IS NOT NULL AND cholesterol.hdl IS NOT NULL
  AND cholesterol.triglycerides IS NOT NULL
  AND regexp_full_match(bloodPressure, '[+-]?[0-9]+/[+-]?[0-9]+/*')
  AND TRY_CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) > 0
  AND TRY_CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) > 0
  AND cholesterol.total > 0 AND cholesterol.ldl > 0 AND cholesterol.hdl > 0 AND cholesterol.triglycerides > 0
  AND glucoseLvl > 0
