WITH won AS (
    FROM current_denials WHERE is_appeal_overturned AND claim_id IS NOT NULL AND appeal_resolution_date IS NOT NULL
),
credited AS (
    SELECT denial_id, paid_amount
    FROM current_payments JOIN won USING (claim_id)
    WHERE appeal_resolution_date <= payment_date
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY appeal_resolution_date DESC, denial_id) = 1
)
SELECT
    ifnull(denial_category, 'Uncategorized') AS denial_category,
    count(*) AS overturned_count,
    count(*) - count(cash) AS unpaid_count,
    ifnull(sum(denied_amount), 0)::DECIMAL(18,2) AS overturned_amount,
    ifnull(sum(cash), 0)::DECIMAL(18,2) AS cash_received,
    if(overturned_amount > 0, round(1000000 * ifnull(sum(cash), 0) / (100 * overturned_amount)) / 100, 0)::DECIMAL(18,2)
        AS recovery_pct
FROM won
LEFT JOIN (SELECT denial_id, sum(ifnull(paid_amount, 0)) AS cash FROM credited GROUP BY denial_id) USING (denial_id)
LEFT JOIN denial_codes ON denial_code = denial_reason_code
GROUP BY 1
