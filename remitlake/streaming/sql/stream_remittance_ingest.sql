SELECT
    line_id, file_name,
    fields[1] AS payment_id,
    fields[2] AS claim_id,
    fields[3] AS payer_id,
    fields[4]::DATE AS payment_date,
    fields[5]::DECIMAL(12,4) AS paid_amount,
    fields[6]::DECIMAL(12,4) AS allowed_amount,
    fields[7]::DECIMAL(12,4) AS adjustment_amount,
    fields[8]::DECIMAL(12,4) AS patient_responsibility,
    fields[9] AS payment_method,
    fields[10] AS check_eft_number,
    fields[11]::TIMESTAMP AS _loaded_at
FROM csv_records
WHERE source_name = 'payments' AND well_formed AND NOT is_lookup
