WITH judged AS (
    SELECT
        *,
        source_name = 'denial_codes' AS is_code,
        well_formed AND if(
            is_code, length(fields[1]) > 10 OR length(fields[2]) > 255 OR length(fields[3]) > 50, length(fields[1]) > 20
        ) IS NOT TRUE AS accepted
    FROM csv_records
    WHERE is_lookup AND source_name IN ('denial_codes', 'payer_contracts')
)
SELECT
    line_id, source_name, accepted,
    code[1] AS denial_code, code[2] AS denial_description, code[3] AS denial_category,
    term[1] AS payer_id, term[2] AS payer_name, term[3] AS plan_type,
    term[4]::DECIMAL(5,2) AS contract_rate_pct, term[5]::DATE AS effective_date, term[6]::DATE AS termination_date
FROM (SELECT *, if(accepted AND is_code, fields, NULL) AS code, if(accepted AND NOT is_code, fields, NULL) AS term FROM judged)
