WITH monthly AS (
    SELECT
        provider_key, date_trunc('month', service_date)::DATE AS revenue_month,
        count(DISTINCT claim_id) AS claim_volume, count(DISTINCT claim_line_id) AS line_item_volume,
        sum(COLUMNS('_amount$|_responsibility$')),
        count(*) FILTER (is_denied) AS refused_lines,
        count(*) FILTER (is_paid AND NOT has_denial_history) AS direct_lines,
        count(*) FILTER (is_paid AND NOT has_denial_history AND days_to_first_payment <= 30) AS clean_lines,
        (round(10 * sum(days_to_first_payment) / count(days_to_first_payment)) / 10)::DECIMAL(18,1) AS avg_days_in_ar
    FROM fct_claims
    GROUP BY ALL
),
rated AS (
    SELECT
        *,
        if(billed_amount > 0, round(1000000 * paid_amount / (100 * billed_amount)) / 100, 0)::DECIMAL(18,2) AS gross,
        if(allowed_amount > 0, round(1000000 * paid_amount / (100 * allowed_amount)) / 100, 0)::DECIMAL(18,2) AS net,
        (round(10000 * COLUMNS('(\w+)_lines$') / claim_volume) / 100)::DECIMAL(18,2) AS "\1",
        20 + 20 * len(list_filter([25, 40, 60, 90], lambda top: avg_days_in_ar <= top)) AS speed
    FROM monthly
)
SELECT
    md5(ifnull(provider_key, '_null_') || '-' || ifnull(revenue_month::TEXT, '_null_')) AS revenue_kpi_key,
    revenue_month, provider_key, provider_name, specialty, specialty_category, practice_name,
    billed_amount::DECIMAL(18,2) AS gross_charges,
    paid_amount::DECIMAL(18,2) AS net_collections,
    allowed_amount::DECIMAL(18,2) AS total_allowed,
    adjustment_amount::DECIMAL(18,2) AS contractual_adjustments,
    denied_amount::DECIMAL(18,2) AS denial_write_offs,
    patient_responsibility::DECIMAL(18,2) AS patient_revenue,
    claim_volume, line_item_volume,
    gross AS gross_collection_rate,
    net AS net_collection_rate,
    (round(100 * paid_amount / claim_volume) / 100)::DECIMAL(18,2) AS avg_revenue_per_claim,
    refused AS denial_rate,
    direct AS first_pass_resolution_rate,
    clean AS clean_claim_rate,
    avg_days_in_ar,
    ifnull(COLUMNS(receivables.* EXCLUDE (provider_key)), 0),
    round(0.25 * (net + direct) + 0.2 * (100 - refused) + 0.15 * (clean + speed), 1)::DECIMAL(18,1) AS revenue_health_score
FROM rated
LEFT JOIN dim_providers USING (provider_key)
LEFT JOIN provider_ar_summary receivables USING (provider_key)
