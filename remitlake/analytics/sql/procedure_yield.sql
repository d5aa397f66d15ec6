SELECT
    procedure_code, cost_tier, rvu_complexity_tier, line_count, denied_lines,
    billed::DECIMAL(18,2) AS total_billed,
    paid::DECIMAL(18,2) AS total_paid,
    (line_count * rvu_total)::DECIMAL(18,2) AS total_rvu,
    if(billed > 0, round(100000 * paid / (100 * billed)) / 10, 0)::DECIMAL(18,1) AS collection_rate_pct,
    if(rvu_total > 0, round(10000 * paid / (100 * total_rvu)) / 100, NULL)::DECIMAL(18,2) AS paid_per_rvu,
    if(standard_charge > 0, round(10000 * billed / (100 * line_count * standard_charge)) / 100, NULL)::DECIMAL(18,2)
        AS charge_ratio
FROM dim_procedures
JOIN (
    SELECT
        procedure_key, count(*) AS line_count, count(*) FILTER (has_denial_history) AS denied_lines,
        ifnull(sum(billed_amount), 0) AS billed, sum(paid_amount) AS paid
    FROM fct_claims
    GROUP BY procedure_key
) USING (procedure_key)
