SELECT
    upper(trim(raw.procedure_code, ' ')) AS procedure_code,
    raw.procedure_code AS raw_procedure_code,
    trim(procedure_description, ' ') AS procedure_description,
    lower(trim(COLUMNS('procedure_category|code_type'), ' ')),
    round(standard_charge, 2)::DECIMAL(18,2) AS standard_charge,
    round(ifnull(COLUMNS('^rvu_'), 0), 2)::DECIMAL(18,2),
    round(list_sum([raw.rvu_work, raw.rvu_practice, raw.rvu_malpractice, 0]), 2)::DECIMAL(18,2) AS rvu_total,
    _loaded_at
FROM procedure_codes raw
WHERE raw.procedure_code IS NOT NULL
