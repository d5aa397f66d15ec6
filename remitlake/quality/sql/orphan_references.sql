WITH pointers (source_name, column_name, target, amount, found) AS (
    SELECT 'claims', 'provider_id', provider_id, billed_amount, provider_id IN (SELECT provider_id FROM dim_providers)
        FROM current_lines
    UNION ALL SELECT 'claims', 'payer_id', payer_id, billed_amount, payer_id IN (SELECT payer_id FROM dim_payers)
        FROM current_lines
    UNION ALL SELECT 'claims', 'patient_id', patient_id, billed_amount, patient_id IN (SELECT patient_id FROM dim_patients)
        FROM current_lines
    UNION ALL SELECT 'claims', 'procedure_code', procedure_code, billed_amount,
        procedure_code IN (SELECT procedure_code FROM dim_procedures) FROM current_lines
    UNION ALL SELECT 'payments', 'claim_id', claim_id, paid_amount, claim_id IN (SELECT claim_id FROM stg_claims)
        FROM current_payments
    UNION ALL SELECT 'payments', 'payer_id', payer_id, paid_amount, payer_id IN (SELECT payer_id FROM dim_payers)
        FROM current_payments
    UNION ALL SELECT 'denials', 'claim_id', claim_id, denied_amount, claim_id IN (SELECT claim_id FROM stg_claims)
        FROM current_denials
    UNION ALL SELECT 'denials', 'denial_reason_code', denial_reason_code, denied_amount,
        denial_reason_code IN (SELECT denial_code FROM denial_codes) FROM current_denials
)
SELECT
    source_name,
    column_name,
    count(orphan) AS checked_rows,
    count(orphan) - count(target) AS null_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(DISTINCT target) FILTER (orphan) AS orphan_values,
    ifnull(sum(amount) FILTER (orphan), 0)::DECIMAL(18,2) AS orphan_amount
FROM (
    VALUES ('claims', 'provider_id'), ('claims', 'payer_id'), ('claims', 'patient_id'), ('claims', 'procedure_code'),
        ('payments', 'claim_id'), ('payments', 'payer_id'), ('denials', 'claim_id'), ('denials', 'denial_reason_code')
) checked (source_name, column_name)
LEFT JOIN (SELECT *, target IS NOT NULL AND NOT found AS orphan FROM pointers) USING (source_name, column_name)
GROUP BY ALL
