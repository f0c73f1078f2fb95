SELECT patientId, latest_id, high_blood_pressure, high_cholesterol, healthy, positives, confirmed_diabetes
FROM {{_patient_flags}}
