SELECT id AS recordId, 'ldl_cholesterol' AS name,
       CASE WHEN cholesterol.ldl <= 100 THEN 'desirable'
            WHEN cholesterol.ldl <= 129 THEN 'near desirable'
            WHEN cholesterol.ldl <= 159 THEN 'borderline high'
            WHEN cholesterol.ldl <= 189 THEN 'high'
            ELSE 'very high' END AS status,
       CASE WHEN cholesterol.ldl <= 100 THEN 'stay healthy!'
            WHEN cholesterol.ldl <= 159 THEN 'Maintain or adopt a healthy lifestyle!'
            WHEN cholesterol.ldl <= 189 THEN 'Cautious'
            ELSE 'Dangerously high' END AS interpretation
FROM health_records
