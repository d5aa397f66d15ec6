SELECT
    claim_key, claim_id, claim_line_id, billed_amount, paid_amount,
    (round(1000000 * (paid_amount - billed_amount) / (100 * billed_amount)) / 100)::DECIMAL(18,2) AS overpayment_pct
FROM fct_claims
WHERE billed_amount > 0 AND 100 * paid_amount > 105 * billed_amount
