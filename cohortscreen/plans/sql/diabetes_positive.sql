SELECT * FROM saved_results
WHERE len(list_filter(healthResults, lambda x: x.name = 'diabetes' AND x.status = 'Diabetes'
                                     AND x.interpretation = 'In the case it is positive, one needs to test again to be sure')) > 0
