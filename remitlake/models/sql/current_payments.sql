SELECT * FROM stg_payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at DESC) = 1
