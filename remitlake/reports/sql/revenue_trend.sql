SELECT
    strftime(revenue_month, '%Y-%m') AS month,
    sum(COLUMNS('gross_charges|net_collections'))::DECIMAL(18,2),
    (round(100 * sum(gross_collection_rate) / (10 * count(*))) / 10)::DECIMAL(18,1) AS collection_rate,
    (round(100 * sum(denial_rate) / (10 * count(*))) / 10)::DECIMAL(18,1) AS denial_rate,
    (round(10 * sum(avg_days_in_ar) / count(avg_days_in_ar)) / 10)::DECIMAL(18,1) AS avg_days_in_ar,
    (round(10 * sum(revenue_health_score) / count(*)) / 10)::DECIMAL(18,1) AS health_score,
    row_number() OVER (ORDER BY revenue_month NULLS LAST)::INT AS sort_order
FROM mart_revenue_kpis
GROUP BY revenue_month
