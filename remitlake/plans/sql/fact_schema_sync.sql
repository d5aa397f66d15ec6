WITH marked AS (
    SELECT *, (_loaded_at <= (SELECT max(_loaded_at) FROM stg_payments_on_2025_01_01)) IS NOT TRUE AS rewritten
    FROM current_payments
)
SELECT
    payment_id, claim_id, paid_amount,
    if(rewritten, payment_method, NULL) AS payment_method,
    if(rewritten, allowed_amount, NULL) AS allowed_amount,
    _loaded_at
FROM marked
