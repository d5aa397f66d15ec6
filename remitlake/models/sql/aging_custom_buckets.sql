WITH aged AS (
    SELECT *, days_outstanding AS age, 6 - len(list_filter([15, 45, 90, 180, 365], lambda top: days_outstanding <= top)) AS place
    FROM fct_aging
)
SELECT
    payer_key,
    ['0-15', '16-45', '46-90', '91-180', '181-365', '366+'][place] || ' days' AS aging_bucket,
    place::INT AS aging_bucket_sort,
    if(age > 365 AND outstanding_balance > 5000, 'critical', if(age > 180, 'high', if(age > 15, 'medium', 'low')))
        AS collection_risk_level,
    count(*) AS line_count,
    count(*) FILTER (age > 365) AS at_risk_lines,
    sum(outstanding_balance)::DECIMAL(18,2) AS balance
FROM aged
GROUP BY ALL
