WITH settled AS (
    SELECT
        claim_id, ifnull(sum(paid_amount), 0) AS paid, ifnull(sum(adjustment_amount), 0) AS adjusted,
        count(*) AS payment_count, max(payment_date) AS last_payment_date
    FROM current_payments
    GROUP BY claim_id
)
SELECT
    claim_id,
    billed::DECIMAL(18,2) AS billed_amount,
    paid::DECIMAL(18,2) AS paid_amount,
    adjusted::DECIMAL(18,2) AS adjustment_amount,
    (paid + adjusted - billed)::DECIMAL(18,2) AS credit_amount,
    if(paid > billed, paid - billed, 0)::DECIMAL(18,2) AS refund_due,
    payment_count,
    last_payment_date,
    credit_amount <= 0.02 AS is_rounding,
    has_unknown_charge
FROM (SELECT claim_id, sum(billed_amount) AS billed, bool_or(billed_amount IS NULL) AS has_unknown_charge FROM current_lines GROUP BY claim_id)
JOIN settled USING (claim_id)
WHERE credit_amount > 0
