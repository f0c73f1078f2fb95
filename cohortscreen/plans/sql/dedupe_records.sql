SELECT DISTINCT id, patientId, age, gender, region, timestamp, glucoseLvl, cholesterol, heartRate, bloodPressure
FROM health_records
