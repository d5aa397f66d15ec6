SELECT
    md5(denial_id) AS denial_key,
    denial_id, claim_id, claim_line_id, provider_key, payer_key, patient_key, procedure_key,
    service_date, submission_date, denial_date, appeal_date, appeal_resolution_date, denial_reason_code, remark_code,
    ifnull(denial_description, 'Unknown') AS denial_description,
    ifnull(denial_category, 'Uncategorized') AS denial_category,
    billed_amount, amount AS denied_amount, appeal_status, is_appealed, is_appeal_overturned,
    (denial_date - submission_date)::INT AS days_submission_to_denial,
    (appeal_date - denial_date)::INT AS days_denial_to_appeal,
    (appeal_resolution_date - appeal_date)::INT AS days_appeal_to_resolution,
    if(amount >= 10000, 'critical', if(amount >= 5000, 'high', if(amount >= 1000, 'medium', 'low'))) AS denial_impact_tier,
    denial._loaded_at
FROM (SELECT * RENAME (denied_amount AS amount) FROM current_denials) denial
LEFT JOIN fct_claims USING (claim_id)
LEFT JOIN denial_codes ON denial_code = denial_reason_code
