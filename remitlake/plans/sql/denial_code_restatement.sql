WITH edition AS (
    FROM lookup_load WHERE accepted AND denial_code IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY denial_code)
)
SELECT
    payer_key,
    fact.denial_category AS old_category,
    ifnull(edition.denial_category, 'Uncategorized') AS new_category,
    count(*) AS fact_rows,
    count(DISTINCT denial_id) AS denial_count,
    count(*) FILTER (fact.denial_description <> ifnull(edition.denial_description, 'Unknown')) AS redescribed_rows,
    ifnull(sum(denied_amount), 0)::DECIMAL(18,2) AS denied_amount
FROM fct_denials fact
LEFT JOIN edition ON denial_code = denial_reason_code
GROUP BY ALL
