SELECT
    payer_id, ledger_month, closing_balance,
    charged::DECIMAL(18,2) AS trailing_charges,
    if(charged > 0, round(1000 * period_days::INT * closing_balance / (100 * charged)) / 10, NULL)::DECIMAL(18,1) AS days_in_ar
FROM (
    SELECT
        *,
        sum(charges) OVER recent AS charged,
        sum(day(last_day(ledger_month))) OVER recent AS period_days
    FROM ar_rollforward
    WHERE last_day(ledger_month) <= (FROM as_of)
    WINDOW recent AS (PARTITION BY payer_id ORDER BY ledger_month RANGE INTERVAL 2 MONTHS PRECEDING)
)
