SELECT id AS recordId, 'triglycerides' AS name,
       CASE WHEN cholesterol.triglycerides <= 150 THEN 'desirable'
            WHEN cholesterol.triglycerides <= 199 THEN 'borderline high'
            WHEN cholesterol.triglycerides <= 499 THEN 'high'
            ELSE 'very high' END AS status,
       CASE WHEN cholesterol.triglycerides <= 150 THEN 'stay healthy!'
            WHEN cholesterol.triglycerides <= 199 THEN 'Maintain or adopt a healthy lifestyle!'
            WHEN cholesterol.triglycerides <= 499 THEN 'Cautious'
            ELSE 'dangerous. Note that a high triglyceride level has been linked to higher risk of coronary artery disease.' END AS interpretation
FROM health_records
