WITH ids (model_name, column_name, all_values) AS (
    SELECT 'claims', 'claim_id', list(claim_id) FROM claims
    UNION ALL SELECT 'denials', 'denial_id', list(denial_id) FROM denials
    UNION ALL SELECT 'payments', 'payment_id', list(payment_id) FROM payments
    UNION ALL SELECT 'providers', 'provider_id', list(provider_id) FROM providers
    UNION ALL SELECT 'payers', 'payer_id', list(payer_id) FROM payers
    UNION ALL SELECT 'patients', 'patient_id', list(patient_id) FROM patients
    UNION ALL SELECT 'procedure_codes', 'procedure_code', list(procedure_code) FROM procedure_codes
),
results (model_name, test_name, column_name, failures) AS (
    SELECT model_name, 'not_null', column_name, ifnull(len(all_values) - list_count(all_values), 0) FROM ids
    UNION ALL SELECT model_name, 'unique', column_name,
        ifnull(len(list_filter(map_values(list_histogram(all_values)), lambda n: n > 1)), 0) FROM ids
    UNION ALL SELECT 'fct_claims', 'overpaid_claims', '*', count(*) FROM overpaid_claims
    UNION ALL SELECT 'fct_claims', 'service_after_submission', '*', count(*) FROM service_after_submission
    UNION ALL SELECT 'fct_claims', 'denied_without_denial', '*', count(*) FROM denied_without_denial
    UNION ALL SELECT 'fct_denials', 'denial_before_submission', '*', count(*) FROM denial_before_submission
    UNION ALL SELECT 'fct_aging', 'closed_claims_in_aging', '*', count(*) FROM closed_claims_in_aging
)
SELECT * REPLACE (failures::BIGINT AS failures), failures = 0 AS passed FROM results
UNION ALL FROM staging_tests
UNION ALL FROM model_tests
