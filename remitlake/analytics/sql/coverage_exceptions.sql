SELECT
    claim_id, claim_line_id, patient_id, payer_id, service_date, billed_amount,
    (service_date < coverage_start_date) IS TRUE AS before_coverage,
    (service_date > coverage_end_date) IS TRUE AS after_coverage,
    (payer_id <> primary_payer_id) IS TRUE AND (payer_id = secondary_payer_id) IS NOT TRUE AS other_payer
FROM current_lines
JOIN dim_patients USING (patient_id)
WHERE before_coverage OR after_coverage OR other_payer
