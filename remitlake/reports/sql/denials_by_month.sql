SELECT month, sum(total_denials)::BIGINT AS total_denials, ifnull(sum(denied_amount), 0)::DECIMAL(18,2) AS denied_amount
FROM denial_trend_by_category
WHERE month IS NOT NULL
GROUP BY month
