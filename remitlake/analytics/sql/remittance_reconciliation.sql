WITH entries AS (
    SELECT
        *,
        (claim_id IN (SELECT claim_id FROM stg_claims)) IS NOT TRUE AS unmatched,
        abs(ifnull(paid_amount, 0) + ifnull(patient_responsibility, 0) - ifnull(allowed_amount, 0)) > 0.01 AS unbalanced,
        claim_id IS NOT NULL AND payment_date IS NOT NULL AND paid_amount IS NOT NULL
            AND row_number() OVER (PARTITION BY payer_id, check_eft_number, claim_id, payment_date, paid_amount) > 1 AS doubled
    FROM current_payments
)
SELECT
    payer_id, check_eft_number,
    count(*) AS entry_count,
    ifnull(sum(paid_amount), 0)::DECIMAL(18,2) AS total_paid,
    max(payment_date) AS last_payment_date,
    count(*) FILTER (unmatched) AS unmatched_entries,
    count(*) FILTER (unbalanced) AS unbalanced_entries,
    count(*) FILTER (doubled) AS double_entries,
    NOT bool_or(unmatched OR unbalanced OR doubled) AS is_clean
FROM entries
GROUP BY ALL
