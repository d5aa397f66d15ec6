SELECT
    md5(payer_id) AS payer_key,
    * EXCLUDE (rate, _loaded_at),
    if(rate >= 80, 'tier_1_high', if(rate >= 60, 'tier_2_medium', if(rate >= 40, 'tier_3_low', 'tier_4_minimal')))
        AS reimbursement_tier,
    payer_category IS NOT DISTINCT FROM 'government' AS is_government_payer
FROM (SELECT *, contracted_rate_pct AS rate FROM stg_payers)
QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY _loaded_at DESC) = 1
