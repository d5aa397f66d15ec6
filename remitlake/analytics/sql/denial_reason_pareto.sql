WITH reasons AS (
    SELECT payer_id, denial_reason_code, count(*) AS denial_count, sum(greatest(denied_amount, 0)) AS denied
    FROM current_denials
    LEFT JOIN (SELECT claim_id, min(payer_id) AS payer_id FROM current_lines GROUP BY claim_id) USING (claim_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER costliest AS place, sum(denied) OVER costliest AS so_far,
        sum(denied) OVER (PARTITION BY payer_id) AS whole
    FROM reasons
    WINDOW costliest AS (PARTITION BY payer_id ORDER BY denied DESC, denial_reason_code NULLS LAST)
)
SELECT
    payer_id, denial_reason_code,
    ifnull(denial_category, 'Uncategorized') AS denial_category,
    denial_count,
    denied::DECIMAL(18,2) AS denied_amount,
    place::INT AS reason_rank,
    if(whole > 0, round(1000000 * so_far / (100 * whole)) / 100, 0)::DECIMAL(18,2) AS cumulative_pct,
    5 * (so_far - denied) < 4 * whole AS is_leading
FROM ranked
LEFT JOIN denial_codes ON denial_code = denial_reason_code
