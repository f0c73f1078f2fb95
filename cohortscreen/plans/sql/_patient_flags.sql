WITH p AS (
  SELECT *,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS s,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS d
  FROM health_records
), flagged AS (
  SELECT patientId, id, timestamp, region, gender, age,
         (s >= 140 OR d >= 90) AS high_blood_pressure,
         (cholesterol.total >= 240 AND cholesterol.ldl >= 160 AND cholesterol.hdl <= 40 AND cholesterol.triglycerides >= 200) AS high_cholesterol,
         (s < 120 AND d < 80 AND cholesterol.total <= 200 AND cholesterol.ldl <= 100 AND cholesterol.hdl > 40
          AND cholesterol.triglycerides <= 150 AND glucoseLvl <= 99) AS healthy,
         glucoseLvl >= 126 AS positive
  FROM p
), positives AS (
  SELECT patientId, CAST(count(*) FILTER (WHERE positive) AS BIGINT) AS positives FROM flagged GROUP BY patientId
), latest AS (
  SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY patientId ORDER BY timestamp DESC, id DESC) = 1
)
SELECT l.patientId, l.id AS latest_id, l.region, l.gender, l.age, l.high_blood_pressure, l.high_cholesterol, l.healthy,
       c.positives, c.positives >= 2 AS confirmed_diabetes
FROM latest l JOIN positives c USING (patientId)
