SELECT * FROM {{grade_total_cholesterol}}
UNION ALL SELECT * FROM {{grade_ldl}}
UNION ALL SELECT * FROM {{grade_hdl}}
UNION ALL SELECT * FROM {{grade_triglycerides}}
