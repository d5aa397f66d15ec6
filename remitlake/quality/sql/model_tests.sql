WITH ids (model_name, column_name, all_values) AS (
    SELECT 'dim_providers', 'provider_key', list(provider_key) FROM dim_providers
    UNION ALL SELECT 'dim_providers', 'provider_id', list(provider_id) FROM dim_providers
    UNION ALL SELECT 'dim_payers', 'payer_key', list(payer_key) FROM dim_payers
    UNION ALL SELECT 'dim_payers', 'payer_id', list(payer_id) FROM dim_payers
    UNION ALL SELECT 'dim_patients', 'patient_key', list(patient_key) FROM dim_patients
    UNION ALL SELECT 'dim_patients', 'patient_id', list(patient_id) FROM dim_patients
    UNION ALL SELECT 'dim_procedures', 'procedure_key', list(procedure_key) FROM dim_procedures
    UNION ALL SELECT 'dim_procedures', 'procedure_code', list(procedure_code) FROM dim_procedures
    UNION ALL SELECT 'fct_claims', 'claim_key', list(claim_key) FROM fct_claims
    UNION ALL SELECT 'fct_denials', 'denial_key', list(denial_key) FROM fct_denials
    UNION ALL SELECT 'fct_payments', 'payment_key', list(payment_key) FROM fct_payments
    UNION ALL SELECT 'fct_aging', 'aging_key', list(aging_key) FROM fct_aging
    UNION ALL SELECT 'mart_denial_summary', 'denial_summary_key', list(denial_summary_key) FROM mart_denial_summary
    UNION ALL SELECT 'mart_payer_performance', 'payer_performance_key', list(payer_performance_key) FROM mart_payer_performance
    UNION ALL SELECT 'mart_revenue_kpis', 'revenue_kpi_key', list(revenue_kpi_key) FROM mart_revenue_kpis
),
results (model_name, test_name, column_name, failures) AS (
    SELECT model_name, 'not_null', column_name, ifnull(len(all_values) - list_count(all_values), 0) FROM ids
    UNION ALL SELECT model_name, 'unique', column_name,
        ifnull(len(list_filter(map_values(list_histogram(all_values)), lambda n: n > 1)), 0) FROM ids
    UNION ALL SELECT 'fct_claims', 'not_null', 'billed_amount', count(*) - count(billed_amount) FROM fct_claims
    UNION ALL SELECT 'dim_procedures', 'between', 'standard_charge', count(*) FROM dim_procedures WHERE standard_charge < 0
    UNION ALL SELECT 'fct_claims', 'between', 'billed_amount', count(*) FROM fct_claims WHERE billed_amount < 0
    UNION ALL SELECT 'fct_aging', 'between', 'outstanding_balance', count(*) FROM fct_aging WHERE outstanding_balance < 0
    UNION ALL SELECT 'fct_claims', 'between', 'collection_rate_pct', count(*) FROM fct_claims
        WHERE collection_rate_pct NOT BETWEEN 0 AND 200
    UNION ALL SELECT 'mart_payer_performance', 'between', 'payer_performance_score', count(*) FROM mart_payer_performance
        WHERE payer_performance_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'mart_revenue_kpis', 'between', 'revenue_health_score', count(*) FROM mart_revenue_kpis
        WHERE revenue_health_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'dim_providers', 'accepted_values', 'specialty_category', count(*) FROM dim_providers
        WHERE specialty_category NOT IN ('Primary Care', 'Specialty', 'Surgical', 'Emergency', 'Ancillary', 'Other')
    UNION ALL SELECT 'dim_payers', 'accepted_values', 'reimbursement_tier', count(*) FROM dim_payers
        WHERE reimbursement_tier NOT IN ('tier_1_high', 'tier_2_medium', 'tier_3_low', 'tier_4_minimal')
    UNION ALL SELECT 'fct_denials', 'accepted_values', 'denial_impact_tier', count(*) FROM fct_denials
        WHERE denial_impact_tier NOT IN ('critical', 'high', 'medium', 'low')
    UNION ALL SELECT 'fct_payments', 'accepted_values', 'payment_classification', count(*) FROM fct_payments
        WHERE payment_classification NOT IN ('full_payment', 'partial_payment', 'zero_payment')
    UNION ALL SELECT 'fct_aging', 'accepted_values', 'collection_risk_level', count(*) FROM fct_aging
        WHERE collection_risk_level NOT IN ('critical', 'high', 'medium', 'low')
)
SELECT * REPLACE (failures::BIGINT AS failures), failures = 0 AS passed FROM results
