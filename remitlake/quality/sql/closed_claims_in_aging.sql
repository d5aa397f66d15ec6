SELECT aging_key, claim_id, waiting.claim_line_id, closed.claim_line_id AS closed_line_id, claim_status, is_paid, is_denied
FROM fct_aging waiting JOIN fct_claims closed USING (claim_id)
WHERE claim_status IN ('paid', 'denied')
