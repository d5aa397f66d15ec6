WITH runs (after_run, day) AS (VALUES (1, DATE '2025-01-01'), (2, DATE '2025-04-01'), (3, DATE '2025-07-01')),
stored_claims AS (
    FROM claim_batches JOIN runs ON run_no <= after_run
    QUALIFY run_no = max(run_no) OVER (PARTITION BY after_run, claim_id, claim_line_id)
),
stored_denials AS (
    FROM denial_batches JOIN runs ON run_no <= after_run
    QUALIFY run_no = max(run_no) OVER (PARTITION BY after_run, denial_id)
),
stored_payments AS (
    FROM payment_batches JOIN runs ON run_no <= after_run
    QUALIFY run_no = max(run_no) OVER (PARTITION BY after_run, payment_id)
),
model_rows (after_run, model_name, amount) AS (
    SELECT after_run, 'fct_claims', paid_amount FROM stored_claims
    UNION ALL SELECT after_run, 'fct_denials', denied_amount FROM stored_denials
    UNION ALL SELECT after_run, 'fct_payments', paid_amount FROM stored_payments
    UNION ALL SELECT after_run, 'fct_aging', outstanding_balance FROM stored_claims
        WHERE NOT is_paid AND NOT is_denied AND outstanding_balance > 0
    UNION ALL SELECT after_run, 'mart_denial_summary', sum(denied_amount) FROM stored_denials
        GROUP BY after_run, payer_key, denial_category, date_trunc('month', denial_date)
    UNION ALL SELECT after_run, 'mart_payer_performance', sum(paid_amount) FROM stored_claims
        GROUP BY after_run, payer_key, date_trunc('month', service_date)
    UNION ALL SELECT after_run, 'mart_revenue_kpis', sum(paid_amount) FROM stored_claims
        GROUP BY after_run, provider_key, date_trunc('month', service_date)
),
expected AS (
    SELECT after_run, unnest([
        'fct_claims', 'fct_denials', 'fct_payments', 'fct_aging',
        'mart_denial_summary', 'mart_payer_performance', 'mart_revenue_kpis'
    ]) AS model_name
    FROM runs
)
SELECT * REPLACE (control_total::DECIMAL(18,2) AS control_total) FROM (
    SELECT 1 AS run_no, * FROM rebuilt_layer_totals_on_2025_01_01
    UNION ALL SELECT 2, * FROM rebuilt_layer_totals_on_2025_04_01
    UNION ALL SELECT 3, * FROM rebuilt_layer_totals
    UNION ALL
    SELECT after_run, model_name, if(model_name LIKE 'fct%', 'facts', 'marts'), count(found.after_run), ifnull(sum(amount), 0)
    FROM expected LEFT JOIN model_rows found USING (after_run, model_name)
    GROUP BY ALL
)
