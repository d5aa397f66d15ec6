WITH changes AS (
    SELECT *, [claim_status] IS DISTINCT FROM lag([claim_status]) OVER loads AS starts
    FROM (SELECT DISTINCT * FROM stg_claims)
    WINDOW loads AS (PARTITION BY claim_id, claim_line_id ORDER BY _loaded_at)
),
periods AS (
    SELECT
        claim_id, claim_line_id, period_no, claim_status,
        min(_loaded_at) AS valid_from, count(*) AS load_count, last(billed_amount ORDER BY _loaded_at) AS billed_amount
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY claim_id, claim_line_id ORDER BY _loaded_at)::INT AS period_no
        FROM changes
    )
    GROUP BY ALL
)
SELECT
    claim_id, claim_line_id, period_no, claim_status, valid_from,
    lead(valid_from) OVER (PARTITION BY claim_id, claim_line_id ORDER BY period_no) AS valid_to,
    valid_to IS NULL AS is_current,
    load_count, billed_amount
FROM periods
