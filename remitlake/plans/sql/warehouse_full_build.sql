SELECT * REPLACE (control_total::DECIMAL(18,2) AS control_total) FROM (
    FROM rebuilt_layer_totals
    UNION ALL SELECT 'fct_claims', 'facts', count(*), ifnull(sum(paid_amount), 0) FROM fct_claims
    UNION ALL SELECT 'fct_denials', 'facts', count(*), ifnull(sum(denied_amount), 0) FROM fct_denials
    UNION ALL SELECT 'fct_payments', 'facts', count(*), ifnull(sum(paid_amount), 0) FROM fct_payments
    UNION ALL SELECT 'fct_aging', 'facts', count(*), ifnull(sum(outstanding_balance), 0) FROM fct_aging
    UNION ALL SELECT 'mart_denial_summary', 'marts', count(*), ifnull(sum(total_denied_amount), 0) FROM mart_denial_summary
    UNION ALL SELECT 'mart_payer_performance', 'marts', count(*), ifnull(sum(total_paid), 0) FROM mart_payer_performance
    UNION ALL SELECT 'mart_revenue_kpis', 'marts', count(*), ifnull(sum(net_collections), 0) FROM mart_revenue_kpis
)
