SELECT
    payer_key,
    row_number() OVER (
        PARTITION BY payer_key
        ORDER BY list_position(['critical', 'high', 'medium', 'low'], collection_risk_level), outstanding_balance DESC,
            days_outstanding DESC NULLS LAST, claim_id, claim_line_id NULLS FIRST
    )::INT AS priority,
    claim_id, claim_line_id, collection_risk_level, outstanding_balance, days_outstanding,
    (round(1000000 * outstanding_balance / (100 * sum(outstanding_balance) OVER (PARTITION BY payer_key))) / 100)::DECIMAL(18,2)
        AS balance_share_pct
FROM fct_aging
QUALIFY priority <= 100
