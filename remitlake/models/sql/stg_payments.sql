SELECT
    payment_id, claim_id, payer_id, payment_date,
    round(COLUMNS('_amount$|_responsibility$'), 2)::DECIMAL(18,2),
    lower(trim(payment_method, ' ')) AS payment_method,
    check_eft_number,
    round(raw.paid_amount + raw.patient_responsibility, 2)::DECIMAL(18,2) AS total_expected_collection,
    _loaded_at
FROM payments raw
WHERE payment_id IS NOT NULL
