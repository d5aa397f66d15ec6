SELECT
    denial_category,
    strftime(denial_month, '%Y-%m') AS month,
    sum(total_denials)::BIGINT AS total_denials,
    sum(total_denied_amount)::DECIMAL(18,2) AS denied_amount,
    (round(100 * sum(appeal_overturn_rate_pct) / (10 * count(*))) / 10)::DECIMAL(18,1) AS overturn_rate,
    sum(COLUMNS('^appeals_'))::BIGINT,
    row_number() OVER (ORDER BY denial_category, denial_month NULLS LAST)::INT AS sort_order
FROM mart_denial_summary
GROUP BY denial_category, denial_month
