SELECT
    * EXCLUDE (age, _loaded_at) REPLACE (lower(trim(gender, ' ')) AS gender),
    CASE WHEN age < 18 THEN 'pediatric' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' ELSE '65+' END AS age_group,
    (coverage_end_date < (FROM as_of)) IS NOT TRUE AS has_active_coverage,
    _loaded_at
FROM (SELECT *, date_diff('year', date_of_birth, (FROM as_of)) AS age FROM patients)
WHERE patient_id IS NOT NULL
