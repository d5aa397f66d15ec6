SELECT * REPLACE (
    upper(trim(procedure_code, ' ')) AS procedure_code,
    upper(trim(diagnosis_code_primary, ' ')) AS diagnosis_code_primary,
    ifnull(upper(trim(diagnosis_code_secondary, ' ')), '') AS diagnosis_code_secondary,
    round(billed_amount, 2)::DECIMAL(18,2) AS billed_amount,
    lower(trim(claim_status, ' ')) AS claim_status
)
FROM claims
WHERE claim_id IS NOT NULL
