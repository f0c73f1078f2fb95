SELECT * FROM saved_results
WHERE len(list_filter(healthResults, lambda x: x.name = 'total_cholesterol' AND x.status = 'high' AND x.interpretation = 'Cautious')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'ldl_cholesterol' AND ((x.status = 'high' AND x.interpretation = 'Cautious')
                                          OR (x.status = 'very high' AND x.interpretation = 'Dangerously high')))) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'hdl_cholesterol' AND x.status = 'major risk' AND x.interpretation = 'hdl cholesterol is very high!')) > 0
  AND len(list_filter(healthResults, lambda x: x.name = 'triglycerides' AND ((x.status = 'high' AND x.interpretation = 'Cautious')
      OR (x.status = 'very high' AND x.interpretation = 'dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.')))) > 0
