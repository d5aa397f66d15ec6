-- Every delivered line that is a record, split into its fields and judged. The layout has a letter per
-- column: s text, d date, t timestamp, b boolean, n number, r rate.
WITH layouts (source_name, layout, header) AS (
    VALUES
        ('claims', 'ssssssssddnsst', 'claim_id,claim_line_id,patient_id,provider_id,payer_id,procedure_code,'
            || 'diagnosis_code_primary,diagnosis_code_secondary,service_date,submission_date,billed_amount,'
            || 'claim_status,place_of_service_code,_loaded_at'),
        ('denials', 'ssdssnsddt', 'denial_id,claim_id,denial_date,denial_reason_code,remark_code,denied_amount,'
            || 'appeal_status,appeal_date,appeal_resolution_date,_loaded_at'),
        ('payments', 'sssdnnnnsst', 'payment_id,claim_id,payer_id,payment_date,paid_amount,allowed_amount,'
            || 'adjustment_amount,patient_responsibility,payment_method,check_eft_number,_loaded_at'),
        ('providers', 'ssssssssbt', 'provider_id,npi,provider_name,provider_type,specialty,tax_id,practice_name,'
            || 'practice_state,is_active,_loaded_at'),
        ('payers', 'ssssddnt', 'payer_id,payer_name,plan_type,payer_category,contract_effective_date,'
            || 'contract_end_date,contracted_rate_pct,_loaded_at'),
        ('patients', 'sdssssddt', 'patient_id,date_of_birth,gender,zip_code,primary_payer_id,secondary_payer_id,'
            || 'coverage_start_date,coverage_end_date,_loaded_at'),
        ('procedure_codes', 'ssssnnnnt', 'procedure_code,procedure_description,procedure_category,code_type,'
            || 'standard_charge,rvu_work,rvu_practice,rvu_malpractice,_loaded_at'),
        ('denial_codes', 'sss', 'denial_code,denial_description,denial_category'),
        ('payer_contracts', 'sssrdd', 'payer_id,payer_name,plan_type,contract_rate_pct,effective_date,termination_date')
),
tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM (SELECT *, false AS is_lookup FROM extract_lines UNION ALL SELECT *, true FROM lookup_lines)
    JOIN layouts USING (source_name)
    WHERE line NOT IN ('', header)
),
split AS (
    SELECT *, [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields FROM tokens
)
SELECT
    line_id, source_name, file_name, is_lookup, layout, fields,
    array_to_string(pieces, ',') = line AND len(fields) = length(layout) AND list_bool_and(list_transform(
        fields,
        lambda field, i: field IS NULL OR CASE layout[i]
            WHEN 'd' THEN field SIMILAR TO '\d{4}-\d\d-\d\d' AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL
            WHEN 't' THEN field SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                AND (try_cast(field AS TIMESTAMP)::TEXT = field) IS TRUE
            WHEN 'b' THEN lower(field) IN ('true', 'false')
            WHEN 'n' THEN field SIMILAR TO '-?\d{1,8}(\.\d{1,4})?'
            WHEN 'r' THEN field SIMILAR TO '-?\d{1,3}(\.\d{1,2})?'
            ELSE true
        END
    )) AS well_formed
FROM split
