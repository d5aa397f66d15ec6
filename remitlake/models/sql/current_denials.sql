SELECT * FROM stg_denials
QUALIFY row_number() OVER (PARTITION BY denial_id ORDER BY _loaded_at DESC) = 1
