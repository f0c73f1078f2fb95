WITH p AS (
  SELECT *,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 1) AS INTEGER) AS s,
         CAST(regexp_extract(bloodPressure, '^([+-]?[0-9]+)/([+-]?[0-9]+)/*$', 2) AS INTEGER) AS d
  FROM health_records
)
SELECT patientId, id AS recordId, timestamp, [
  {'name': 'blood_pressure',
   'status': CASE WHEN s >= 180 OR d >= 110 THEN 'Hypertensive Crisis'
                  WHEN s >= 160 OR d >= 100 THEN 'High Blood Pressure - stage 2'
                  WHEN s >= 140 OR d >= 90 THEN 'High Blood Pressure - stage 1'
                  WHEN s >= 120 OR d >= 80 THEN 'Prehypertension' ELSE 'Normal' END,
   'interpretation': CASE WHEN s >= 180 OR d >= 110 THEN '5/5, from a scale of 1: Normal TO 5: See a doctor immediately'
                          WHEN s >= 160 OR d >= 100 THEN '4/5, from a scale of 1: Normal TO 5: See a doctor immediately'
                          WHEN s >= 140 OR d >= 90 THEN '3/5, from a scale of 1: Normal TO 5: See a doctor immediately'
                          WHEN s >= 120 OR d >= 80 THEN 'Maintain or adopt a healthy lifestyle!' ELSE 'Stay healthy!' END},
  {'name': 'total_cholesterol',
   'status': CASE WHEN cholesterol.total <= 200 THEN 'desirable' WHEN cholesterol.total <= 239 THEN 'borderline high' ELSE 'high' END,
   'interpretation': CASE WHEN cholesterol.total <= 200 THEN 'stay healthy!' WHEN cholesterol.total <= 239 THEN 'Maintain or adopt a healthy lifestyle!' ELSE 'Cautious' END},
  {'name': 'ldl_cholesterol',
   'status': CASE WHEN cholesterol.ldl <= 100 THEN 'desirable' WHEN cholesterol.ldl <= 129 THEN 'near desirable'
                  WHEN cholesterol.ldl <= 159 THEN 'borderline high' WHEN cholesterol.ldl <= 189 THEN 'high' ELSE 'very high' END,
   'interpretation': CASE WHEN cholesterol.ldl <= 100 THEN 'stay healthy!' WHEN cholesterol.ldl <= 159 THEN 'Maintain or adopt a healthy lifestyle!'
                          WHEN cholesterol.ldl <= 189 THEN 'Cautious' ELSE 'Dangerously high' END},
  {'name': 'hdl_cholesterol',
   'status': CASE WHEN cholesterol.hdl >= 60 THEN 'less risk' WHEN cholesterol.hdl >= 41 THEN 'normal' ELSE 'major risk' END,
   'interpretation': CASE WHEN cholesterol.hdl >= 41 THEN 'stay healthy!' ELSE 'hdl cholesterol is very high!' END},
  {'name': 'triglycerides',
   'status': CASE WHEN cholesterol.triglycerides <= 150 THEN 'desirable' WHEN cholesterol.triglycerides <= 199 THEN 'borderline high'
                  WHEN cholesterol.triglycerides <= 499 THEN 'high' ELSE 'very high' END,
   'interpretation': CASE WHEN cholesterol.triglycerides <= 150 THEN 'stay healthy!' WHEN cholesterol.triglycerides <= 199 THEN 'Maintain or adopt a healthy lifestyle!'
                          WHEN cholesterol.triglycerides <= 499 THEN 'Cautious'
                          ELSE 'dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.' END},
  {'name': 'diabetes',
   'status': CASE WHEN glucoseLvl <= 44 THEN 'Abnormally low' WHEN glucoseLvl <= 99 THEN 'Normal' WHEN glucoseLvl <= 125 THEN 'Pre-Diabetes' ELSE 'Diabetes' END,
   'interpretation': CASE WHEN glucoseLvl <= 44 THEN 'cautiously low' WHEN glucoseLvl <= 99 THEN 'Stay healthy!'
                          WHEN glucoseLvl <= 125 THEN 'Borderline, maintain or adopt a healthy lifestyle!'
                          ELSE 'In the case it is positive, one needs to test again to be sure' END}
] AS healthResults
FROM p
