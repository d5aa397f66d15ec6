WITH described AS (
    SELECT line.*, ifnull(COLUMNS('^(age_group|payer_category|specialty_category)$'), 'unknown')
    FROM fct_claims line
    LEFT JOIN dim_patients USING (patient_key)
    LEFT JOIN dim_payers USING (payer_key)
    LEFT JOIN dim_providers USING (provider_key)
)
SELECT
    age_group, payer_category, specialty_category,
    count(*) AS line_count,
    count(DISTINCT claim_id) AS claim_count,
    count(DISTINCT patient_key) AS patient_count,
    ifnull(sum(billed_amount), 0)::DECIMAL(18,2) AS total_billed,
    sum(paid_amount)::DECIMAL(18,2) AS total_paid,
    if(total_billed > 0, round(1000000 * sum(paid_amount) / (100 * total_billed)) / 100, 0)::DECIMAL(18,2) AS collection_rate_pct,
    (round(10000 * count(*) FILTER (is_denied) / claim_count) / 100)::DECIMAL(18,2) AS denial_rate_pct
FROM described
GROUP BY CUBE (age_group, payer_category, specialty_category)
HAVING count(*) > 0
