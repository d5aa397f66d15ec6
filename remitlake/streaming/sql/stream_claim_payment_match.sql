SELECT
    *,
    CASE
        WHEN payment_seen_at IS NULL THEN 'awaiting_payment'
        WHEN claim_seen_at IS NULL THEN 'awaiting_claim'
        WHEN payment_seen_at < claim_seen_at THEN 'payment_first'
        ELSE 'matched'
    END AS match_state,
    (payment_seen_at::DATE - claim_seen_at::DATE)::INT AS wait_days
FROM (SELECT claim_id, min(_loaded_at) AS claim_seen_at FROM stg_claims GROUP BY claim_id)
FULL JOIN (SELECT claim_id, min(_loaded_at) AS payment_seen_at FROM stg_payments GROUP BY claim_id) USING (claim_id)
WHERE claim_id IS NOT NULL
