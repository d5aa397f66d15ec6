WITH weighted AS (
    SELECT
        *,
        if(bool_or(billed_amount > 0) OVER (PARTITION BY claim_id), greatest(100 * billed_amount, 0), 1)::HUGEINT AS weight,
        (100 * paid_amount)::HUGEINT AS cents
    FROM fct_claims
),
shares AS (
    SELECT *, sign(cents) * ((2 * abs(cents) * sum(weight) OVER lines + whole) // (2 * whole)) AS share
    FROM (SELECT *, sum(weight) OVER (PARTITION BY claim_id) AS whole FROM weighted)
    WINDOW lines AS (PARTITION BY claim_id ORDER BY claim_line_id NULLS FIRST)
)
SELECT
    claim_id, claim_line_id, billed_amount, paid_amount AS claim_paid,
    ((share - lag(share, 1, 0) OVER (PARTITION BY claim_id ORDER BY claim_line_id NULLS FIRST))::BIGINT * 0.01)::DECIMAL(18,2)
        AS allocated_paid,
    (billed_amount - allocated_paid)::DECIMAL(18,2) AS line_balance
FROM shares
