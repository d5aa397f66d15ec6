SELECT
    * EXCLUDE (_loaded_at) REPLACE (
        trim(payer_name, ' ') AS payer_name,
        lower(trim(plan_type, ' ')) AS plan_type,
        lower(trim(payer_category, ' ')) AS payer_category,
        round(contracted_rate_pct, 2)::DECIMAL(18,2) AS contracted_rate_pct
    ),
    (contract_end_date < (FROM as_of)) IS NOT TRUE AS is_contract_active,
    _loaded_at
FROM payers
WHERE payer_id IS NOT NULL
