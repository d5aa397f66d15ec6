WITH bookings AS (
    SELECT payer_id, date_trunc('month', day)::DATE AS ledger_month, sum(COLUMNS('_amount$'))
    FROM (
        SELECT payer_id, submission_date AS day, billed_amount FROM current_lines
        UNION ALL BY NAME
        SELECT payer_id, payment_date AS day, paid_amount, adjustment_amount FROM current_payments
    )
    WHERE day IS NOT NULL
    GROUP BY ALL
),
ledger AS (
    SELECT
        payer_id, ledger_month,
        ifnull(sum(billed_amount), 0)::DECIMAL(18,2) AS charged,
        ifnull(sum(paid_amount), 0)::DECIMAL(18,2) AS paid,
        ifnull(sum(adjustment_amount), 0)::DECIMAL(18,2) AS adjusted
    FROM (
        FROM bookings
        UNION ALL BY NAME
        SELECT payer_id, unnest(generate_series(min(ledger_month), max(ledger_month), INTERVAL 1 MONTH))::DATE AS ledger_month
        FROM bookings GROUP BY payer_id
    )
    GROUP BY ALL
)
SELECT
    payer_id, ledger_month,
    ifnull(sum(charged - paid - adjusted) OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(18,2)
        AS opening_balance,
    charged AS charges, paid AS payments, adjusted AS adjustments,
    sum(charged - paid - adjusted) OVER months::DECIMAL(18,2) AS closing_balance
FROM ledger
WINDOW months AS (PARTITION BY payer_id ORDER BY ledger_month)
