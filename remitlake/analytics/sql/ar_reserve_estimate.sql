WITH days (is_past, day) AS (VALUES (true, DATE '2024-06-30'), (false, DATE '2025-06-30')),
cash AS (
    SELECT claim_id, sum(paid_amount) FILTER (is_past) AS paid_then, sum(paid_amount) FILTER (NOT is_past) AS paid_now
    FROM (
        FROM stg_payments JOIN days ON _loaded_at::DATE <= day
        QUALIFY row_number() OVER (PARTITION BY day, payment_id ORDER BY _loaded_at DESC) = 1
    )
    GROUP BY ALL
),
open_lines AS (
    SELECT
        is_past, payer_id, aging_bucket,
        (100 * (billed_amount - ifnull(if(is_past, paid_then, paid_now), 0)))::HUGEINT AS cents,
        least(greatest(100 * (ifnull(paid_now, 0) - ifnull(paid_then, 0)), 0)::HUGEINT, cents) AS recovered
    FROM (
        FROM stg_claims JOIN days ON _loaded_at::DATE <= day
        QUALIFY row_number() OVER (PARTITION BY day, claim_id, claim_line_id ORDER BY _loaded_at DESC) = 1
    )
    LEFT JOIN cash USING (claim_id)
    JOIN aging_buckets ON ifnull(day - submission_date, 121) BETWEEN youngest AND oldest
    WHERE cents > 0 AND (claim_status IN ('paid', 'denied')) IS NOT TRUE
),
cells AS (
    SELECT is_past, payer_id, aging_bucket, count(*) AS lines, sum(cents) AS cents, sum(recovered) AS recovered
    FROM open_lines GROUP BY ALL
),
rated AS (
    SELECT
        present.payer_id, present.aging_bucket, present.lines, present.cents AS balance,
        if(own.cents > 0, 'payer', if(pooled.cents > 0, 'bucket', 'none')) AS rate_basis,
        coalesce(own.recovered, pooled.recovered, 0) AS part, coalesce(own.cents, pooled.cents, 1) AS whole
    FROM cells present
    LEFT JOIN (FROM cells WHERE is_past AND lines >= 30) own
        ON own.payer_id IS NOT DISTINCT FROM present.payer_id AND own.aging_bucket = present.aging_bucket
    LEFT JOIN (SELECT aging_bucket, sum(cents) AS cents, sum(recovered) AS recovered FROM cells WHERE is_past GROUP BY ALL) pooled
        ON pooled.aging_bucket = present.aging_bucket
    WHERE NOT present.is_past
)
SELECT
    payer_id, aging_bucket, lines AS line_count,
    (balance::BIGINT * 0.01)::DECIMAL(18,2) AS open_balance,
    rate_basis,
    (((20000 * part + whole) // (2 * whole))::BIGINT * 0.01)::DECIMAL(18,2) AS recovery_pct,
    (((2 * balance * part + whole) // (2 * whole))::BIGINT * 0.01)::DECIMAL(18,2) AS expected_cash,
    (open_balance - expected_cash)::DECIMAL(18,2) AS reserve_amount
FROM rated
