SELECT id AS recordId, 'diabetes' AS name,
       CASE WHEN glucoseLvl <= 44 THEN 'Abnormally low'
            WHEN glucoseLvl <= 99 THEN 'Normal'
            WHEN glucoseLvl <= 125 THEN 'Pre-Diabetes'
            ELSE 'Diabetes' END AS status,
       CASE WHEN glucoseLvl <= 44 THEN 'cautiously low'
            WHEN glucoseLvl <= 99 THEN 'Stay healthy!'
            WHEN glucoseLvl <= 125 THEN 'Borderline, maintain or adopt a healthy lifestyle!'
            ELSE 'In the case it is positive, one needs to test again to be sure' END AS interpretation
FROM health_records
