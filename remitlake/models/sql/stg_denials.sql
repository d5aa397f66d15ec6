SELECT
    denial_id, claim_id, denial_date, appeal_date, appeal_resolution_date,
    upper(trim(denial_reason_code, ' ')) AS denial_reason_code,
    ifnull(upper(trim(remark_code, ' ')), '') AS remark_code,
    round(denied_amount, 2)::DECIMAL(18,2) AS denied_amount,
    appeal AS appeal_status,
    appeal <> 'none' AS is_appealed,
    appeal = 'overturned' AS is_appeal_overturned,
    _loaded_at
FROM (SELECT *, ifnull(lower(trim(appeal_status, ' ')), 'none') AS appeal FROM denials)
WHERE denial_id IS NOT NULL
