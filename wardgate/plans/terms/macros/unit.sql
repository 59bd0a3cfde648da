-- The unit of a lab test, if it is checked.
CASE $1 WHEN 'Hemoglobin' THEN 'g/dL' WHEN 'Potassium' THEN 'mmol/L' WHEN 'WBC' THEN '10^9/L'
    WHEN 'Creatinine' THEN 'mg/dL' WHEN 'Lactate' THEN 'mmol/L' END
