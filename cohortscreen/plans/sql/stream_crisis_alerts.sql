WITH valid AS (
  SELECT *, CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS systolic,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS diastolic
  FROM {{_valid_arrivals}}
), alerts AS (
  SELECT * FROM valid WHERE systolic >= 180 OR diastolic >= 110
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at) = 1
), history AS (SELECT * FROM {{_pressure_grades}})
SELECT a.id, a.patientId, a.timestamp, a.arrived_at, a.systolic, a.diastolic,
       max(h.timestamp) AS previous_at, arg_max(h.status, (h.timestamp, h.id)) AS previous_status
FROM alerts a LEFT JOIN history h ON h.patientId = a.patientId AND h.timestamp < a.timestamp
GROUP BY ALL
