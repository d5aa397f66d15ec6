SELECT
    payer_name, plan_type, payer_category, denial_rate, collection_rate, performance_score, total_billed,
    median(denial_rate::DECIMAL(18,2)) OVER () AS median_denial_rate,
    median(collection_rate::DECIMAL(18,2)) OVER () AS median_collection_rate,
    if(performance_score < 40, 'red', if(performance_score < 65, 'amber', 'green')) AS score_band,
    rank() OVER (ORDER BY performance_score)::INT AS rank_from_worst
FROM payer_scorecard
WHERE payer_category IN ('commercial', 'government')
