WITH cohorts AS (
    SELECT claim_id, date_trunc('month', min(service_date))::DATE AS cohort_month, sum(billed_amount) AS billed
    FROM current_lines GROUP BY claim_id HAVING cohort_month IS NOT NULL
),
receipts AS (
    SELECT cohort_month, greatest(date_diff('month', cohort_month, payment_date), 0) AS lag_months, sum(paid_amount) AS paid
    FROM current_payments JOIN cohorts USING (claim_id)
    WHERE payment_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT cohort_month, billed, unnest(generate_series(0, ifnull(longest, 0))) AS lag_months
    FROM (SELECT cohort_month, ifnull(sum(billed), 0) AS billed FROM cohorts GROUP BY ALL)
    LEFT JOIN (SELECT cohort_month, max(lag_months) AS longest FROM receipts GROUP BY ALL) USING (cohort_month)
)
SELECT
    cohort_month,
    lag_months::INT AS lag_months,
    billed::DECIMAL(18,2) AS cohort_billed,
    ifnull(paid, 0)::DECIMAL(18,2) AS paid_amount,
    so_far::DECIMAL(18,2) AS cumulative_paid,
    if(billed > 0, round(1000000 * so_far / (100 * billed)) / 100, 0)::DECIMAL(18,2) AS cumulative_pct
FROM (
    SELECT *, sum(ifnull(paid, 0)) OVER (PARTITION BY cohort_month ORDER BY lag_months) AS so_far
    FROM grid LEFT JOIN receipts USING (cohort_month, lag_months)
)
