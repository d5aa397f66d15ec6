SELECT
    payer_key,
    date_trunc('month', payment_date)::DATE AS payment_month,
    payment_method,
    count(*) AS payment_count,
    sum(paid_amount)::DECIMAL(18,2) AS method_total
FROM fct_payments
GROUP BY ALL
