SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS sort_order
FROM (
    SELECT 'specialty_category' AS filter_name, specialty_category AS option_value
    FROM dim_providers SEMI JOIN fct_claims USING (provider_key)
    UNION
    SELECT 'payer_category', payer_category FROM dim_payers SEMI JOIN fct_claims USING (payer_key)
)
WHERE option_value IS NOT NULL
