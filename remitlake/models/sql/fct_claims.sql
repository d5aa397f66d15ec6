WITH activity AS (
    SELECT
        claim_id,
        min(payment_date) AS first_payment_date,
        max(payment_date) AS last_payment_date,
        min(denial_date) AS first_denial_date,
        ifnull(sum(COLUMNS('_amount$|_responsibility$')), 0)::DECIMAL(18,2),
        count(payment_id) AS payment_count,
        count(denial_id) AS denial_count,
        bool_or(is_appealed IS TRUE) AS has_appeal,
        bool_or(is_appeal_overturned IS TRUE) AS has_successful_appeal
    FROM (
        SELECT claim_id FROM current_lines
        UNION ALL BY NAME FROM current_payments
        UNION ALL BY NAME FROM current_denials
    )
    GROUP BY claim_id
)
SELECT
    md5(claim_id || '-' || ifnull(claim_line_id, '_null_')) AS claim_key,
    claim_id, claim_line_id, provider_key, payer_key, patient_key, procedure_key,
    service_date, submission_date, first_payment_date, last_payment_date, first_denial_date,
    procedure_code, diagnosis_code_primary, diagnosis_code_secondary, claim_status, place_of_service_code,
    billed_amount, paid_amount, allowed_amount, adjustment_amount, patient_responsibility, payment_count,
    denied_amount, denial_count, has_appeal, has_successful_appeal,
    (billed_amount - paid_amount)::DECIMAL(18,2) AS outstanding_balance,
    if(billed_cents > 0, round(1000000 * paid_amount / billed_cents) / 100, 0)::DECIMAL(18,2) AS collection_rate_pct,
    if(billed_cents > 0, round(1000000 * allowed_amount / billed_cents) / 100, 0)::DECIMAL(18,2) AS allowed_rate_pct,
    (ifnull(first_payment_date, (FROM as_of)) - submission_date)::INT AS days_to_first_payment,
    (submission_date - service_date)::INT AS days_service_to_submission,
    (claim_status = 'denied') IS TRUE AS is_denied,
    (claim_status = 'paid') IS TRUE AS is_paid,
    (claim_status = 'submitted') IS TRUE AS is_pending,
    denial_count > 0 AS has_denial_history,
    _loaded_at
FROM (SELECT *, 100 * billed_amount AS billed_cents FROM current_lines)
JOIN activity USING (claim_id)
LEFT JOIN dim_providers USING (provider_id)
LEFT JOIN dim_payers USING (payer_id)
LEFT JOIN dim_patients USING (patient_id)
LEFT JOIN dim_procedures USING (procedure_code)
