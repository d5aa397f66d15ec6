-- Control totals of the layers that every run rebuilds from the sources.
SELECT 'stg_claims' AS model_name, 'staging' AS layer, count(*) AS row_count, ifnull(sum(billed_amount), 0) AS control_total
FROM stg_claims
UNION ALL SELECT 'stg_denials', 'staging', count(*), ifnull(sum(denied_amount), 0) FROM stg_denials
UNION ALL SELECT 'stg_payments', 'staging', count(*), ifnull(sum(paid_amount), 0) FROM stg_payments
UNION ALL SELECT 'stg_providers', 'staging', count(*), NULL FROM stg_providers
UNION ALL SELECT 'stg_payers', 'staging', count(*), NULL FROM stg_payers
UNION ALL SELECT 'stg_patients', 'staging', count(*), NULL FROM stg_patients
UNION ALL SELECT 'stg_procedures', 'staging', count(*), NULL FROM stg_procedures
UNION ALL SELECT 'dim_providers', 'dimensions', count(*), NULL FROM dim_providers
UNION ALL SELECT 'dim_payers', 'dimensions', count(*), NULL FROM dim_payers
UNION ALL SELECT 'dim_patients', 'dimensions', count(*), NULL FROM dim_patients
UNION ALL SELECT 'dim_procedures', 'dimensions', count(*), NULL FROM dim_procedures
