SELECT * FROM (
  SELECT arrived_at, id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure,
    CASE WHEN id IS NULL OR patientId IS NULL OR age IS NULL OR gender IS NULL OR region IS NULL OR timestamp IS NULL
              OR glucoseLvl IS NULL OR heartRate IS NULL OR bloodPressure IS NULL OR cholesterol.total IS NULL
              OR cholesterol.ldl IS NULL OR cholesterol.hdl IS NULL OR cholesterol.triglycerides IS NULL THEN 'missing_field'
         WHEN NOT (regexp_full_match(bloodPressure, '[+-]?[0-9]+/[+-]?[0-9]+/*')
                   AND coalesce(TRY_CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/', 1) AS INTEGER) > 0, false)
                   AND coalesce(TRY_CAST(regexp_extract(bloodPressure, '/([+-]?[0-9]+)/*$', 1) AS INTEGER) > 0, false))
              THEN 'bad_blood_pressure'
         WHEN NOT (cholesterol.total > 0 AND cholesterol.ldl > 0 AND cholesterol.hdl > 0 AND cholesterol.triglycerides > 0)
              THEN 'bad_cholesterol'
         WHEN NOT glucoseLvl > 0 THEN 'bad_glucose'
    END AS reason
  FROM record_arrivals
) WHERE reason IS NOT NULL
