-- Standard claim adjustment reason codes, by the category they are reported under.
WITH rules (category, codes) AS (
    VALUES
        ('Patient Responsibility', ['1', '2', '3']),
        ('Coding Error', ['4', '5', '181', '182', '236']),
        ('Missing Information', ['16', '151', '226', '227']),
        ('Duplicate', ['18']),
        ('Eligibility', ['26', '27', '31', '32', '33', '109']),
        ('Timely Filing', ['29']),
        ('Authorization', ['39', '55', '136', '197']),
        ('Medical Necessity', ['49', '170']),
        ('Non-Covered Service', ['50', '96', '167', '204']),
        ('Contractual', ['23', '45', '97']),
        ('Benefit Limit', ['35', '119', '222']),
        ('Bundling', ['234']),
        ('Out of Network', ['242'])
),
overrides (denial_reason_code, local_category) AS (VALUES ('999', 'Custom Category'), ('45', 'Fee Schedule'))
SELECT
    denial_id,
    denial_reason_code,
    coalesce(local_category, category, 'Uncategorized') AS denial_category,
    local_category IS NOT NULL AS is_override,
    _loaded_at
FROM stg_denials
LEFT JOIN overrides USING (denial_reason_code)
LEFT JOIN (SELECT category, unnest(codes) AS denial_reason_code FROM rules) USING (denial_reason_code)
