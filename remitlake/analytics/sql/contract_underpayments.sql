WITH priced AS (
    SELECT
        claim_id, payer_id, served AS service_date, billed::DECIMAL(18,2) AS billed_amount, contract_rate_pct,
        round(billed * contract_rate_pct * 0.01, 2)::DECIMAL(18,2) AS expected_amount
    FROM (SELECT claim_id, payer_id, min(service_date) AS served, sum(billed_amount) AS billed FROM current_lines GROUP BY ALL)
    JOIN payer_contracts USING (payer_id)
    WHERE contract_rate_pct IS NOT NULL AND effective_date <= served AND (termination_date < served) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY claim_id, payer_id ORDER BY effective_date DESC, contract_rate_pct DESC) = 1
)
SELECT *, (expected_amount - allowed_amount)::DECIMAL(18,2) AS shortfall
FROM priced
JOIN (SELECT claim_id, payer_id, sum(allowed_amount)::DECIMAL(18,2) AS allowed_amount FROM current_payments GROUP BY ALL)
    USING (claim_id, payer_id)
WHERE shortfall >= 1
