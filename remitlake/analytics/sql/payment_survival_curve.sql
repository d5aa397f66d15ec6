SELECT
    *,
    list_reduce(
        list(1 - paid_lines / waiting_lines ORDER BY day_no) OVER (PARTITION BY payer_key ORDER BY day_no),
        lambda so_far, factor: so_far * factor
    ) AS unpaid_probability
FROM (
    SELECT
        payer_key, days_to_first_payment AS day_no,
        (sum(count(*)) OVER (PARTITION BY payer_key ORDER BY days_to_first_payment DESC))::BIGINT AS waiting_lines,
        count(first_payment_date) AS paid_lines,
        count(*) - count(first_payment_date) AS unpaid_lines
    FROM fct_claims
    WHERE days_to_first_payment >= 0
    GROUP BY payer_key, days_to_first_payment
)
