SELECT
    payer_id, payment_date,
    count(*) AS payment_count,
    count(*) FILTER (paid_amount < 0) AS reversal_count,
    ifnull(sum(paid_amount), 0)::DECIMAL(18,2) AS total_paid,
    ifnull(sum(allowed_amount), 0)::DECIMAL(18,2) AS total_allowed
FROM current_payments
GROUP BY ALL
