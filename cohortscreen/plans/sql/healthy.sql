SELECT * FROM saved_results
WHERE len(list_filter(healthResults, lambda x: x.name = 'blood_pressure' AND x.status = 'Normal' AND x.interpretation = 'Stay healthy!')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'total_cholesterol' AND x.status = 'desirable' AND x.interpretation = 'stay healthy!')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'ldl_cholesterol' AND x.status = 'desirable' AND x.interpretation = 'stay healthy!')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'hdl_cholesterol' AND x.status IN ('normal', 'less risk') AND x.interpretation = 'stay healthy!')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'triglycerides' AND x.status = 'desirable' AND x.interpretation = 'stay healthy!')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'diabetes' AND ((x.status = 'Normal' AND x.interpretation = 'Stay healthy!')
                                          OR (x.status = 'Abnormally low' AND x.interpretation = 'cautiously low')))) > 0
