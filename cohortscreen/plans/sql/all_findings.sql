SELECT * FROM {{grade_blood_pressure}}
UNION ALL SELECT * FROM {{grade_lipid_panel}}
UNION ALL SELECT * FROM {{grade_glucose}}
