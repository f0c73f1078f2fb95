SELECT id, patientId, timestamp, systolic, diastolic
FROM (SELECT id, patientId, timestamp,
             CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS systolic,
             CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS diastolic
      FROM health_records)
WHERE systolic >= 180 OR diastolic >= 110
