SELECT patientId, recordId, timestamp,
  len(list_filter(healthResults, lambda x: x.name = 'blood_pressure' AND (
        (x.status = 'High Blood Pressure - stage 1' AND x.interpretation = '3/5, from a scale of 1: Normal TO 5: See a doctor immediately')
     OR (x.status = 'High Blood Pressure - stage 2' AND x.interpretation = '4/5, from a scale of 1: Normal TO 5: See a doctor immediately')
     OR (x.status = 'Hypertensive Crisis' AND x.interpretation = '5/5, from a scale of 1: Normal TO 5: See a doctor immediately')))) > 0
  AS high_blood_pressure,
  (len(list_filter(healthResults, lambda x: x.name = 'total_cholesterol' AND x.status = 'high' AND x.interpretation = 'Cautious')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'ldl_cholesterol' AND ((x.status = 'high' AND x.interpretation = 'Cautious')
                                          OR (x.status = 'very high' AND x.interpretation = 'Dangerously high')))) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'hdl_cholesterol' AND x.status = 'major risk' AND x.interpretation = 'hdl cholesterol is very high!')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'triglycerides' AND ((x.status = 'high' AND x.interpretation = 'Cautious')
      OR (x.status = 'very high' AND x.interpretation = 'dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.')))) > 0)
  AS high_cholesterol,
  (len(list_filter(healthResults, lambda x: x.name = 'blood_pressure' AND x.status = 'Normal' AND x.interpretation = 'Stay healthy!')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'total_cholesterol' AND x.status = 'desirable' AND x.interpretation = 'stay healthy!')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'ldl_cholesterol' AND x.status = 'desirable' AND x.interpretation = 'stay healthy!')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'hdl_cholesterol' AND x.status IN ('normal', 'less risk') AND x.interpretation = 'stay healthy!')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'triglycerides' AND x.status = 'desirable' AND x.interpretation = 'stay healthy!')) > 0
   AND len(list_filter(healthResults, lambda x: x.name = 'diabetes' AND ((x.status = 'Normal' AND x.interpretation = 'Stay healthy!')
                                          OR (x.status = 'Abnormally low' AND x.interpretation = 'cautiously low')))) > 0)
  AS healthy,
  len(list_filter(healthResults, lambda x: x.name = 'diabetes' AND x.status = 'Diabetes'
                                 AND x.interpretation = 'In the case it is positive, one needs to test again to be sure')) > 0
  AS positive
FROM saved_results
