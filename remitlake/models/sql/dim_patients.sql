SELECT
    md5(patient_id) AS patient_key,
    * EXCLUDE (_loaded_at),
    secondary_payer_id IS NOT NULL AS has_secondary_insurance,
    date_diff('month', coverage_start_date, ifnull(coverage_end_date, (FROM as_of)))::INT AS coverage_duration_months
FROM stg_patients
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY _loaded_at DESC) = 1
