SELECT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
FROM health_records
WHERE cholesterol.total > 0 AND cholesterol.ldl > 0 AND cholesterol.hdl > 0 AND cholesterol.triglycerides > 0
