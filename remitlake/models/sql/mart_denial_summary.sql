WITH monthly AS (
    SELECT
        payer_key, denial_category, date_trunc('month', denial_date)::DATE AS denial_month,
        count(*) AS n, count(DISTINCT claim_id) AS claim_count,
        sum(denied_amount) AS denied, count(denied_amount) AS priced, max(denied_amount) AS largest,
        sum(billed_amount) AS billed,
        count(*) FILTER (is_appealed) AS appealed, count(*) FILTER (is_appeal_overturned) AS won,
        sum(if(is_appeal_overturned, denied_amount, 0)) AS recovered,
        (round(10 * sum(COLUMNS('^days_')) / count(COLUMNS('^days_'))) / 10)::DECIMAL(18,1),
        histogram(denial_impact_tier) AS tiers,
        list(DISTINCT denial_reason_code) FILTER (denial_reason_code IS NOT NULL) AS codes
    FROM fct_denials
    GROUP BY ALL
)
SELECT
    md5(concat_ws('-', ifnull(payer_key, '_null_'), denial_category, ifnull(denial_month::TEXT, '_null_')))
        AS denial_summary_key,
    payer_key, denial_category, denial_month,
    n AS total_denials,
    claim_count AS unique_claims_denied,
    denied::DECIMAL(18,2) AS total_denied_amount,
    (round(100 * denied / priced) / 100)::DECIMAL(18,2) AS avg_denied_amount,
    largest AS max_denied_amount,
    billed::DECIMAL(18,2) AS total_billed_amount,
    if(billed > 0, round(1000000 * denied / (100 * billed)) / 100, 0)::DECIMAL(18,2) AS denial_rate_pct,
    appealed AS appeals_submitted,
    won AS appeals_overturned,
    if(appealed > 0, round(10000 * won / appealed) / 100, 0)::DECIMAL(18,2) AS appeal_overturn_rate_pct,
    recovered::DECIMAL(18,2) AS recovered_through_appeals,
    days_submission_to_denial AS avg_days_to_denial,
    days_denial_to_appeal AS avg_days_to_appeal,
    days_appeal_to_resolution AS avg_days_to_resolution,
    ifnull(tiers['critical'], 0)::BIGINT AS critical_denials,
    ifnull(tiers['high'], 0)::BIGINT AS high_impact_denials,
    ifnull(tiers['medium'], 0)::BIGINT AS medium_impact_denials,
    ifnull(tiers['low'], 0)::BIGINT AS low_impact_denials,
    array_to_string(list_sort(codes), ', ') AS denial_reason_codes_list
FROM monthly
