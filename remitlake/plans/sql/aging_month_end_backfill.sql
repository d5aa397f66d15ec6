WITH month_ends AS (SELECT last_day(DATE '2023-07-01' + to_months(n::INT)) AS snapshot_date FROM range(24) months (n)),
lines_then AS (
    FROM stg_claims JOIN month_ends ON _loaded_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, claim_id, claim_line_id ORDER BY _loaded_at DESC) = 1
),
payments_then AS (
    FROM stg_payments JOIN month_ends ON _loaded_at::DATE <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, payment_id ORDER BY _loaded_at DESC) = 1
)
SELECT
    snapshot_date, payer_id, aging_bucket, aging_bucket_sort,
    count(*) AS line_count,
    sum(billed_amount - ifnull(paid, 0))::DECIMAL(18,2) AS balance
FROM lines_then
LEFT JOIN (SELECT snapshot_date, claim_id, sum(paid_amount) AS paid FROM payments_then GROUP BY ALL)
    USING (snapshot_date, claim_id)
JOIN aging_buckets ON ifnull(snapshot_date - submission_date, 121) BETWEEN youngest AND oldest
WHERE billed_amount > ifnull(paid, 0) AND (claim_status IN ('paid', 'denied')) IS NOT TRUE
GROUP BY ALL
