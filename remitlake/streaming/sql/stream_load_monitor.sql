WITH arrivals (source_name, id, event_date, loaded_at) AS (
    SELECT 'claims', claim_id, submission_date, _loaded_at FROM claims
    UNION ALL SELECT 'payments', payment_id, payment_date, _loaded_at FROM payments
    UNION ALL SELECT 'denials', denial_id, denial_date, _loaded_at FROM denials
)
SELECT
    source_name,
    loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) - count(id) AS missing_id_rows,
    count(*) - count(event_date) AS undated_rows,
    count(*) FILTER (loaded_at::DATE > event_date + 7) AS late_rows,
    max(loaded_at) AS last_loaded_at
FROM arrivals
GROUP BY ALL
