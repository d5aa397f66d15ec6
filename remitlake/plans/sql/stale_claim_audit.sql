WITH both_versions AS (
    SELECT *, -1 AS side FROM fct_claims_incremental UNION ALL BY NAME SELECT *, 1 AS side FROM fct_claims
),
compared AS (
    SELECT
        claim_id,
        claim_line_id,
        max(run_no) AS run_no,
        sum(side * paid_amount)::DECIMAL(18,2) AS paid_gap,
        sum(side * denied_amount)::DECIMAL(18,2) AS denied_gap,
        count(DISTINCT [COLUMNS(* EXCLUDE (claim_id, claim_line_id, run_no, side))])
    FROM both_versions
    GROUP BY claim_id, claim_line_id
)
SELECT claim_id, claim_line_id, string_agg(name, ',' ORDER BY name) AS changed_columns, run_no, paid_gap, denied_gap
FROM (UNPIVOT compared ON COLUMNS(* EXCLUDE (claim_id, claim_line_id, run_no, paid_gap, denied_gap)))
WHERE value > 1
GROUP BY ALL
