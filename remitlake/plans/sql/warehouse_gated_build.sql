WITH failures AS (SELECT model_name, count(*) FILTER (NOT passed) AS failed FROM model_tests GROUP BY model_name),
-- A pattern for everything that lies upstream of each fact and mart.
lineage (model_name, upstream) AS (
    VALUES
        ('fct_claims', 'dim_.*'),
        ('fct_denials', 'dim_.*'),
        ('fct_payments', 'dim_payers|dim_providers'),
        ('fct_aging', 'dim_.*|fct_claims'),
        ('mart_denial_summary', 'dim_.*|fct_denials'),
        ('mart_payer_performance', 'dim_.*|fct_claims|fct_payments'),
        ('mart_revenue_kpis', 'dim_.*|fct_claims|fct_aging')
),
held_back AS (
    SELECT DISTINCT lineage.model_name, true AS skipped
    FROM lineage JOIN failures ON failures.model_name SIMILAR TO upstream AND failed > 0
)
SELECT
    model_name,
    if(skipped, 'skipped', if(failed > 0, 'failed', 'passed')) AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, failed)::INT AS failed_tests
FROM failures
JOIN warehouse_full_build USING (model_name)
LEFT JOIN held_back USING (model_name)
