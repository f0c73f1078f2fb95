SELECT id AS recordId, 'total_cholesterol' AS name,
       CASE WHEN cholesterol.total <= 200 THEN 'desirable'
            WHEN cholesterol.total <= 239 THEN 'borderline high'
            ELSE 'high' END AS status,
       CASE WHEN cholesterol.total <= 200 THEN 'stay healthy!'
            WHEN cholesterol.total <= 239 THEN 'Maintain or adopt a healthy lifestyle!'
            ELSE 'Cautious' END AS interpretation
FROM health_records
