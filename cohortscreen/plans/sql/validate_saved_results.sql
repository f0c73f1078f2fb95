WITH known(name, status, interpretation) AS (VALUES
  ('blood_pressure', 'Hypertensive Crisis', '5/5, from a scale of 1: Normal TO 5: See a doctor immediately'),
  ('blood_pressure', 'High Blood Pressure - stage 2', '4/5, from a scale of 1: Normal TO 5: See a doctor immediately'),
  ('blood_pressure', 'High Blood Pressure - stage 1', '3/5, from a scale of 1: Normal TO 5: See a doctor immediately'),
  ('blood_pressure', 'Prehypertension', 'Maintain or adopt a healthy lifestyle!'),
  ('blood_pressure', 'Normal', 'Stay healthy!'),
  ('total_cholesterol', 'desirable', 'stay healthy!'),
  ('total_cholesterol', 'borderline high', 'Maintain or adopt a healthy lifestyle!'),
  ('total_cholesterol', 'high', 'Cautious'),
  ('ldl_cholesterol', 'desirable', 'stay healthy!'),
  ('ldl_cholesterol', 'near desirable', 'Maintain or adopt a healthy lifestyle!'),
  ('ldl_cholesterol', 'borderline high', 'Maintain or adopt a healthy lifestyle!'),
  ('ldl_cholesterol', 'high', 'Cautious'),
  ('ldl_cholesterol', 'very high', 'Dangerously high'),
  ('hdl_cholesterol', 'less risk', 'stay healthy!'),
  ('hdl_cholesterol', 'normal', 'stay healthy!'),
  ('hdl_cholesterol', 'major risk', 'hdl cholesterol is very high!'),
  ('triglycerides', 'desirable', 'stay healthy!'),
  ('triglycerides', 'borderline high', 'Maintain or adopt a healthy lifestyle!'),
  ('triglycerides', 'high', 'Cautious'),
  ('triglycerides', 'very high', 'dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.'),
  ('diabetes', 'Abnormally low', 'cautiously low'),
  ('diabetes', 'Normal', 'Stay healthy!'),
  ('diabetes', 'Pre-Diabetes', 'Borderline, maintain or adopt a healthy lifestyle!'),
  ('diabetes', 'Diabetes', 'In the case it is positive, one needs to test again to be sure')
), rows_ AS (
  SELECT row_number() OVER () AS row_key, * FROM saved_results
), elems AS (
  SELECT r.row_key, e.pos, e.x,
         CASE e.x.name WHEN 'blood_pressure' THEN 1 WHEN 'total_cholesterol' THEN 2 WHEN 'ldl_cholesterol' THEN 3
                       WHEN 'hdl_cholesterol' THEN 4 WHEN 'triglycerides' THEN 5 WHEN 'diabetes' THEN 6 END AS rank
  FROM rows_ r, LATERAL (SELECT unnest(generate_series(1, len(r.healthResults))) AS pos, unnest(r.healthResults) AS x) e
), per_row AS (
  SELECT row_key,
         bool_or(NOT EXISTS (SELECT 1 FROM known k WHERE k.name = x.name AND k.status = x.status AND k.interpretation = x.interpretation)) AS unknown,
         count(DISTINCT rank) FILTER (WHERE rank IS NOT NULL) < 6 AS missing,
         count(x.name) > count(DISTINCT x.name) AS repeated
  FROM elems GROUP BY row_key
), order_check AS (
  SELECT row_key, bool_or(rank < prev_rank) AS out_of_order
  FROM (SELECT row_key, rank, lag(rank) OVER (PARTITION BY row_key ORDER BY pos) AS prev_rank FROM elems WHERE rank IS NOT NULL)
  GROUP BY row_key
)
SELECT r.patientId, r.recordId, r.timestamp,
       CASE WHEN len(r.healthResults) = 0 THEN ['empty']
            ELSE list_filter([CASE WHEN p.missing THEN 'missing_name' END,
                              CASE WHEN coalesce(o.out_of_order, false) THEN 'out_of_order' END,
                              CASE WHEN p.repeated THEN 'repeated_name' END,
                              CASE WHEN p.unknown THEN 'unknown_finding' END], lambda x: x IS NOT NULL) END AS problems
FROM rows_ r LEFT JOIN per_row p USING (row_key) LEFT JOIN order_check o USING (row_key)
WHERE len(r.healthResults) = 0 OR p.missing OR coalesce(o.out_of_order, false) OR p.repeated OR p.unknown
