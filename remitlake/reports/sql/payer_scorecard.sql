SELECT *, rank() OVER (ORDER BY performance_score DESC)::INT AS score_rank
FROM (
    SELECT
        payer_name, plan_type, payer_category,
        (round(10 * sum(payer_performance_score) / count(*)) / 10)::DECIMAL(18,1) AS performance_score,
        (round(100 * sum(denial_rate_pct) / (10 * count(*))) / 10)::DECIMAL(18,1) AS denial_rate,
        (round(100 * sum(collection_rate_pct) / (10 * count(*))) / 10)::DECIMAL(18,1) AS collection_rate,
        (round(10 * sum(avg_days_to_payment) / count(avg_days_to_payment)) / 10)::DECIMAL(18,1) AS avg_days_to_payment,
        sum(COLUMNS('total_(billed|paid|denied)'))::DECIMAL(18,2)
    FROM mart_payer_performance
    GROUP BY ALL
)
