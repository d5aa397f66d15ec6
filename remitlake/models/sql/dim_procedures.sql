SELECT
    md5(procedure_code) AS procedure_key,
    * EXCLUDE (raw_procedure_code, _loaded_at),
    if(standard_charge >= 5000, 'high', if(standard_charge >= 1000, 'medium', if(standard_charge >= 250, 'low', 'minimal')))
        || '_cost' AS cost_tier,
    if(rvu_total >= 10, 'high', if(rvu_total >= 5, 'medium', if(rvu_total >= 1, 'low', 'minimal')))
        || '_complexity' AS rvu_complexity_tier
FROM stg_procedures
QUALIFY row_number() OVER (PARTITION BY procedure_code ORDER BY _loaded_at DESC, raw_procedure_code) = 1
