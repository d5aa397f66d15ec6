SELECT
    claim_id, claim_line_id, _loaded_at,
    concat_ws(
        ',',
        if(claim_id IS NULL, 'no_claim_id', NULL),
        if(claim_line_id IS NULL, 'no_line_id', NULL),
        if(billed_amount IS NULL, 'no_billed_amount', NULL),
        if(service_date IS NULL, 'no_service_date', NULL),
        if(round(billed_amount, 2) NOT BETWEEN 0 AND 999999, 'billed_out_of_range', NULL),
        if(lower(trim(claim_status, ' ')) NOT IN ('submitted', 'accepted', 'denied', 'paid', 'appealed'), 'bad_status', NULL),
        if(service_date > submission_date, 'service_after_submission', NULL)
    ) AS reasons
FROM claims
WHERE reasons <> ''
