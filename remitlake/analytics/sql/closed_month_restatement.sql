WITH loads (source_name, record, month, amount, loaded_at) AS (
    SELECT 'claims', [claim_id, claim_line_id], date_trunc('month', service_date), billed_amount, _loaded_at FROM stg_claims
    UNION ALL SELECT 'payments', [payment_id], date_trunc('month', payment_date), paid_amount, _loaded_at FROM stg_payments
    UNION ALL SELECT 'denials', [denial_id], date_trunc('month', denial_date), denied_amount, _loaded_at FROM stg_denials
),
closes AS (
    SELECT DISTINCT source_name, record, month AS ledger_month, month + INTERVAL '1 month 10 days' AS closed_at FROM loads
),
compared AS (
    SELECT
        source_name, record, ledger_month,
        count(*) FILTER (loaded_at < closed_at) > 0 AS known,
        arg_max_null(month, loaded_at) FILTER (loaded_at < closed_at) IS NOT DISTINCT FROM ledger_month AS was_in,
        arg_max_null(month, loaded_at) IS NOT DISTINCT FROM ledger_month AS is_in,
        arg_max(ifnull(amount, 0), loaded_at) FILTER (loaded_at < closed_at) AS reported,
        arg_max(ifnull(amount, 0), loaded_at) AS latest
    FROM closes JOIN loads USING (source_name, record)
    WHERE closed_at <= (FROM as_of)
    GROUP BY source_name, record, ledger_month
)
SELECT
    source_name, ledger_month::DATE AS ledger_month,
    sum(if(was_in, reported, 0))::DECIMAL(18,2) AS reported_amount,
    sum(if(NOT known, latest, 0))::DECIMAL(18,2) AS late_amount,
    sum(if(known AND NOT was_in, latest, 0))::DECIMAL(18,2) AS moved_in_amount,
    sum(if(is_in, 0, reported))::DECIMAL(18,2) AS moved_out_amount,
    sum(if(was_in AND is_in, latest - reported, 0))::DECIMAL(18,2) AS corrected_amount,
    sum(if(is_in, latest, 0))::DECIMAL(18,2) AS current_amount
FROM compared
WHERE was_in OR is_in
GROUP BY ALL
