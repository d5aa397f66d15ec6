SELECT claim_key, claim_id, claim_line_id, claim_status
FROM fct_claims ANTI JOIN fct_denials USING (claim_id)
WHERE is_denied
