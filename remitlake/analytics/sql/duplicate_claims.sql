WITH attempts AS (
    SELECT
        patient_id, provider_id, procedure_code, service_date, claim_id,
        row_number() OVER service::INT AS attempt_no,
        first(claim_id) OVER service AS first_claim_id,
        lag(claim_id) OVER service AS previous_claim_id,
        min(line.submission_date) AS submission_date,
        sum(billed_amount)::DECIMAL(18,2) AS billed_amount
    FROM current_lines line
    WHERE COLUMNS('patient_id|provider_id|procedure_code|service_date') IS NOT NULL
    GROUP BY patient_id, provider_id, procedure_code, service_date, claim_id
    WINDOW service AS (
        PARTITION BY patient_id, provider_id, procedure_code, service_date
        ORDER BY min(line.submission_date) NULLS LAST, claim_id
    )
)
SELECT
    *,
    if(
        EXISTS (FROM current_denials denial WHERE denial.claim_id = previous_claim_id AND denial_date <= submission_date),
        'resubmission',
        'duplicate'
    ) AS repeat_kind
FROM attempts
WHERE attempt_no > 1
