SELECT
    *,
    if(health_score >= 70, 'green', if(health_score >= 50, 'amber', 'red')) AS health_band,
    rank() OVER (ORDER BY health_score DESC)::INT AS score_rank
FROM (
    SELECT
        provider_name, specialty, specialty_category,
        (round(100 * sum(gross_collection_rate) / (10 * count(*))) / 10)::DECIMAL(18,1) AS collection_rate,
        (round(100 * sum(denial_rate) / (10 * count(*))) / 10)::DECIMAL(18,1) AS denial_rate,
        sum(claim_volume)::BIGINT AS claim_volume,
        sum(COLUMNS('gross_charges|net_collections'))::DECIMAL(18,2),
        (round(10 * sum(revenue_health_score) / count(*)) / 10)::DECIMAL(18,1) AS health_score
    FROM mart_revenue_kpis
    GROUP BY ALL
)
