WITH requests (request_no, payers, specialties) AS (
    VALUES (1, NULL, NULL), (2, ['government'], ['Primary Care', 'Surgical']), (3, ['commercial', 'self_pay'], ['Emergency'])
),
unfiltered (report_name, label, category, amount, report_rank) AS (
    SELECT 'denials_by_category', denial_category, NULL, denied_amount, amount_rank FROM denials_by_category
    UNION ALL SELECT 'denials_by_month', month, NULL, denied_amount, NULL FROM denials_by_month
    UNION ALL SELECT 'report_filter_options', option_value, filter_name, NULL, sort_order FROM report_filter_options
)
SELECT
    request_no, 'payer_quadrants' AS report_name, payer_name AS label, payer_category AS category, total_billed AS amount,
    rank() OVER (PARTITION BY request_no ORDER BY performance_score)::INT AS report_rank,
    performance_score AS score,
    if(score < 40, 'red', if(score < 65, 'amber', 'green')) AS band,
    median(denial_rate::DECIMAL(18,2)) OVER (PARTITION BY request_no) AS median_denial_rate,
    median(collection_rate::DECIMAL(18,2)) OVER (PARTITION BY request_no) AS median_collection_rate
FROM payer_scorecard JOIN requests ON payers IS NULL OR list_contains(payers, payer_category)
UNION ALL
SELECT
    request_no, 'provider_leaderboard', provider_name, specialty_category, gross_charges,
    rank() OVER (PARTITION BY request_no ORDER BY health_score DESC)::INT, health_score, health_band, NULL, NULL
FROM provider_leaderboard JOIN requests ON specialties IS NULL OR list_contains(specialties, specialty_category)
UNION ALL
SELECT unnest([1, 2, 3]), *, NULL, NULL, NULL, NULL FROM unfiltered
