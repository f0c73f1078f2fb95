SELECT * FROM saved_results
WHERE len(list_filter(healthResults, lambda x: x.name = 'blood_pressure' AND (
        (x.status = 'High Blood Pressure - stage 1' AND x.interpretation = '3/5, from a scale of 1: Normal TO 5: See a doctor immediately')
     OR (x.status = 'High Blood Pressure - stage 2' AND x.interpretation = '4/5, from a scale of 1: Normal TO 5: See a doctor immediately')
     OR (x.status = 'Hypertensive Crisis' AND x.interpretation = '5/5, from a scale of 1: Normal TO 5: See a doctor immediately')))) > 0
