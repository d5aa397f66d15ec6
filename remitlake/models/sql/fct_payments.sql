WITH per_line AS (
    SELECT
        payment.*, claim_line_id, provider_key, service_date, submission_date, billed_amount, payer.payer_key,
        100 * payment.paid_amount::DECIMAL(24,2) AS paid,
        100 * payment.allowed_amount AS allowed,
        100 * billed_amount::DECIMAL(24,2) AS billed,
        (100 * contracted_rate_pct)::BIGINT AS rate
    FROM current_payments payment
    LEFT JOIN fct_claims USING (claim_id)
    LEFT JOIN dim_payers payer USING (payer_id)
)
SELECT
    md5(payment_id) AS payment_key,
    payment_id, claim_id, claim_line_id, payer_key, provider_key, service_date, submission_date, payment_date,
    payment_method, check_eft_number,
    billed_amount, allowed_amount, paid_amount, adjustment_amount, patient_responsibility, total_expected_collection,
    if(billed > 0, round(10000 * paid / billed) / 100, 0)::DECIMAL(18,2) AS reimbursement_rate_pct,
    if(allowed > 0, round(10000 * paid / allowed) / 100, 0)::DECIMAL(18,2) AS paid_to_allowed_pct,
    if(billed > 0 AND rate > 0, round((10000 * paid - rate * billed) / billed) / 100, NULL)::DECIMAL(18,2)
        AS contract_variance_pct,
    (payment_date - submission_date)::INT AS days_to_payment,
    if(paid >= billed, 'full_payment', if(paid > 0, 'partial_payment', 'zero_payment')) AS payment_classification,
    _loaded_at
FROM per_line
