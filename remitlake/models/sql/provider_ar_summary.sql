SELECT
    provider_key,
    sum(owed)::DECIMAL(18,2) AS total_ar_balance,
    sum(if(place = 1, owed, 0))::DECIMAL(18,2) AS ar_0_30,
    sum(if(place = 2, owed, 0))::DECIMAL(18,2) AS ar_31_60,
    sum(if(place = 3, owed, 0))::DECIMAL(18,2) AS ar_61_90,
    sum(if(place = 4, owed, 0))::DECIMAL(18,2) AS ar_91_120,
    sum(if(place = 5, owed, 0))::DECIMAL(18,2) AS ar_120_plus,
    count(*) FILTER (is_at_risk) AS at_risk_claims,
    (round(10 * sum(days_outstanding) / count(days_outstanding)) / 10)::DECIMAL(18,1) AS avg_days_outstanding,
    (round(1000000 * sum(if(place > 3, owed, 0)) / (100 * sum(owed))) / 100)::DECIMAL(18,2) AS ar_over_90_pct
FROM (SELECT *, outstanding_balance AS owed, aging_bucket_sort AS place FROM fct_aging)
GROUP BY provider_key
