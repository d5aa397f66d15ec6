SELECT
    denial_id, claim_id, denial_reason_code,
    ifnull(denial_category, 'Uncategorized') AS denial_category,
    denied_amount,
    if(denied_amount >= 10000, 'critical', 'high') AS denial_impact_tier,
    _loaded_at AS alerted_at
FROM stg_denials
LEFT JOIN denial_codes ON denial_code = denial_reason_code
WHERE denied_amount >= 5000
QUALIFY row_number() OVER (PARTITION BY denial_id ORDER BY _loaded_at) = 1
