SELECT
    provider_key, revenue_month, specialty_category, revenue_health_score,
    count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY revenue_health_score DESC) AS peer_rank,
    median(revenue_health_score::DECIMAL(18,2)) OVER peers AS peer_median,
    if(
        date_diff('month', lag(revenue_month) OVER own, revenue_month) = 1,
        revenue_health_score - lag(revenue_health_score) OVER own,
        NULL
    )::DECIMAL(18,1) AS score_change,
    sum(net_collections) OVER (own RANGE INTERVAL 2 MONTHS PRECEDING)::DECIMAL(18,2) AS trailing_collections
FROM mart_revenue_kpis
WHERE provider_key IS NOT NULL AND revenue_month IS NOT NULL
WINDOW peers AS (PARTITION BY revenue_month, specialty_category), own AS (PARTITION BY provider_key ORDER BY revenue_month)
