SELECT denial_key, denial_id, claim_id, claim_line_id, submission_date, denial_date, days_submission_to_denial AS days_diff
FROM fct_denials
WHERE days_diff < 0
