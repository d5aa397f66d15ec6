SELECT *, rank() OVER (ORDER BY denied_amount)::INT AS amount_rank
FROM (
    SELECT
        denial_category,
        sum(total_denials)::BIGINT AS total_denials,
        ifnull(sum(denied_amount), 0)::DECIMAL(18,2) AS denied_amount,
        sum(overturn_rate)::DOUBLE / count(*) AS overturn_rate
    FROM denial_trend_by_category
    GROUP BY denial_category
)
