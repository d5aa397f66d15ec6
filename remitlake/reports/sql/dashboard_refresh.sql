SELECT
    ifnull(sum(gross_charges), 0)::DECIMAL(18,2) AS total_charges,
    ifnull(sum(net_collections), 0)::DECIMAL(18,2) AS total_collected,
    ifnull(sum(balance), 0)::DECIMAL(18,2) AS total_ar_balance,
    (round(total_charges / 10000) / 100)::DECIMAL(18,2) AS charges_millions,
    (round(total_collected / 10000) / 100)::DECIMAL(18,2) AS collected_millions,
    (round(total_ar_balance / 10000) / 100)::DECIMAL(18,2) AS ar_millions,
    (round(10 * sum(collection_rate) / count(collection_rate)) / 10)::DECIMAL(18,1) AS avg_collection_rate,
    (round(10 * sum(denial_rate) / count(denial_rate)) / 10)::DECIMAL(18,1) AS avg_denial_rate,
    round(10 * sum(health_score) / (10 * count(health_score)))::DECIMAL(18,0) AS avg_health_score
FROM (FROM revenue_trend UNION ALL BY NAME FROM aging_distribution)
