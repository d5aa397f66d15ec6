SELECT claim_key, claim_id, claim_line_id, service_date, submission_date, days_service_to_submission AS days_diff
FROM fct_claims
WHERE days_diff < 0
