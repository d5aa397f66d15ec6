WITH monthly AS (
    SELECT
        payer_key, date_trunc('month', service_date)::DATE AS service_month,
        count(DISTINCT claim_id) AS total_claims, count(DISTINCT claim_line_id) AS total_claim_lines,
        sum(COLUMNS('_amount$|_responsibility$|_balance$'))::DECIMAL(18,2),
        sum(COLUMNS('^is_|has_denial_history')::INT)::BIGINT,
        (round(10 * sum(COLUMNS('^days_')) / count(COLUMNS('^days_'))) / 10)::DECIMAL(18,1)
    FROM fct_claims
    GROUP BY ALL
),
rated AS (
    SELECT
        *,
        if(billed_amount > 0, round(1000000 * paid_amount::DECIMAL(28,2) / (100 * billed_amount)) / 100, 0)::DECIMAL(18,2)
            AS collected,
        (round(10000 * is_denied / total_claims) / 100)::DECIMAL(18,2) AS refused,
        25 + 25 * len(list_filter([30, 60, 90], lambda top: days_to_first_payment <= top)) AS speed
    FROM monthly
)
SELECT
    md5(ifnull(payer_key, '_null_') || '-' || ifnull(service_month::TEXT, '_null_')) AS payer_performance_key,
    payer_key, service_month,
    payer_name, plan_type, payer_category, contracted_rate_pct, reimbursement_tier, is_government_payer,
    total_claims, total_claim_lines,
    billed_amount AS total_billed,
    paid_amount AS total_paid,
    allowed_amount AS total_allowed,
    adjustment_amount AS total_adjustments,
    denied_amount AS total_denied,
    patient_responsibility AS total_patient_responsibility,
    outstanding_balance AS total_outstanding,
    collected AS collection_rate_pct,
    if(contracted_rate_pct > 0, collected - contracted_rate_pct, NULL)::DECIMAL(18,2) AS contract_performance_variance_pct,
    is_denied AS denied_claims,
    has_denial_history AS claims_with_denials,
    refused AS denial_rate_pct,
    days_to_first_payment AS avg_days_to_payment,
    days_service_to_submission AS avg_days_to_submit,
    is_paid AS paid_claims,
    is_pending AS pending_claims,
    round(0.4 * collected + 0.3 * (100 - refused + speed), 1)::DECIMAL(18,1) AS payer_performance_score
FROM rated
LEFT JOIN dim_payers USING (payer_key)
