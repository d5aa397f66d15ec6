SELECT
    claim_key AS aging_key,
    claim_id, claim_line_id, provider_key, payer_key, patient_key, procedure_key, service_date, submission_date,
    billed_amount, paid_amount, outstanding_balance,
    age AS days_outstanding,
    aging_bucket,
    aging_bucket_sort,
    (age > 120) IS TRUE AS is_at_risk,
    if(age > 120 AND outstanding_balance > 5000, 'critical', if(age > 90, 'high', if(age > 30, 'medium', 'low')))
        AS collection_risk_level
FROM (SELECT *, ((FROM as_of) - submission_date)::INT AS age FROM fct_claims)
JOIN aging_buckets ON ifnull(age, 121) BETWEEN youngest AND oldest
WHERE NOT is_paid AND NOT is_denied AND outstanding_balance > 0
