SELECT id AS recordId, 'hdl_cholesterol' AS name,
       CASE WHEN cholesterol.hdl >= 60 THEN 'less risk'
            WHEN cholesterol.hdl >= 41 THEN 'normal'
            ELSE 'major risk' END AS status,
       CASE WHEN cholesterol.hdl >= 41 THEN 'stay healthy!'
            ELSE 'hdl cholesterol is very high!' END AS interpretation
FROM health_records
