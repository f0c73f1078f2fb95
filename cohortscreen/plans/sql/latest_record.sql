SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
FROM health_records
QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, id DESC) = 1
