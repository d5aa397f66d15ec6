WITH priced AS (FROM current_lines WHERE billed_amount > 0),
fences AS (
    SELECT
        procedure_code,
        amounts[ceil(len(amounts) / 4)::BIGINT] AS lower_quartile,
        amounts[ceil(3 * len(amounts) / 4)::BIGINT] AS upper_quartile,
        (upper_quartile + 3 * (upper_quartile - lower_quartile))::DECIMAL(18,2) AS upper_fence,
        len(amounts) AS peer_lines
    FROM (SELECT procedure_code, list_sort(list(billed_amount)) AS amounts FROM priced GROUP BY procedure_code)
)
SELECT
    claim_id, claim_line_id, provider_id, procedure_code, billed_amount, lower_quartile, upper_quartile, upper_fence, peer_lines
FROM priced
JOIN fences USING (procedure_code)
WHERE peer_lines >= 30 AND billed_amount > upper_fence
