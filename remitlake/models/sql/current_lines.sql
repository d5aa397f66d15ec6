SELECT * FROM stg_claims
QUALIFY row_number() OVER (PARTITION BY claim_id, claim_line_id ORDER BY _loaded_at DESC) = 1
