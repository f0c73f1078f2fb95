WITH known(idx, name, status, interpretation) AS (VALUES
  (1, 'blood_pressure', 'Hypertensive Crisis', '5/5, from a scale of 1: Normal TO 5: See a doctor immediately'),
  (2, 'blood_pressure', 'High Blood Pressure - stage 2', '4/5, from a scale of 1: Normal TO 5: See a doctor immediately'),
  (3, 'blood_pressure', 'High Blood Pressure - stage 1', '3/5, from a scale of 1: Normal TO 5: See a doctor immediately'),
  (4, 'blood_pressure', 'Prehypertension', 'Maintain or adopt a healthy lifestyle!'),
  (5, 'blood_pressure', 'Normal', 'Stay healthy!'),
  (6, 'total_cholesterol', 'desirable', 'stay healthy!'),
  (7, 'total_cholesterol', 'borderline high', 'Maintain or adopt a healthy lifestyle!'),
  (8, 'total_cholesterol', 'high', 'Cautious'),
  (9, 'ldl_cholesterol', 'desirable', 'stay healthy!'),
  (10, 'ldl_cholesterol', 'near desirable', 'Maintain or adopt a healthy lifestyle!'),
  (11, 'ldl_cholesterol', 'borderline high', 'Maintain or adopt a healthy lifestyle!'),
  (12, 'ldl_cholesterol', 'high', 'Cautious'),
  (13, 'ldl_cholesterol', 'very high', 'Dangerously high'),
  (14, 'hdl_cholesterol', 'less risk', 'stay healthy!'),
  (15, 'hdl_cholesterol', 'normal', 'stay healthy!'),
  (16, 'hdl_cholesterol', 'major risk', 'hdl cholesterol is very high!'),
  (17, 'triglycerides', 'desirable', 'stay healthy!'),
  (18, 'triglycerides', 'borderline high', 'Maintain or adopt a healthy lifestyle!'),
  (19, 'triglycerides', 'high', 'Cautious'),
  (20, 'triglycerides', 'very high', 'dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.'),
  (21, 'diabetes', 'Abnormally low', 'cautiously low'),
  (22, 'diabetes', 'Normal', 'Stay healthy!'),
  (23, 'diabetes', 'Pre-Diabetes', 'Borderline, maintain or adopt a healthy lifestyle!'),
  (24, 'diabetes', 'Diabetes', 'In the case it is positive, one needs to test again to be sure')
)
SELECT f.recordId,
       list({'name': f.name, 'status': f.status, 'interpretation': f.interpretation}
            ORDER BY CASE f.name WHEN 'blood_pressure' THEN 1 WHEN 'total_cholesterol' THEN 2 WHEN 'ldl_cholesterol' THEN 3
                                 WHEN 'hdl_cholesterol' THEN 4 WHEN 'triglycerides' THEN 5 WHEN 'diabetes' THEN 6 ELSE 7 END,
                     coalesce(k.idx, 25), f.name, f.status, f.interpretation) AS healthResults
FROM {{all_findings}} f
LEFT JOIN known k ON k.name = f.name AND k.status = f.status AND k.interpretation = f.interpretation
GROUP BY f.recordId
