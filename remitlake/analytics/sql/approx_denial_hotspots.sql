SELECT procedure_key, denial_reason_code, count(*) AS denial_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM fct_denials
WHERE procedure_key IS NOT NULL AND denial_reason_code IS NOT NULL
GROUP BY procedure_key, denial_reason_code
QUALIFY 1000 * denial_estimate >= total_rows
