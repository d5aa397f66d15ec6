WITH weekly AS (
    SELECT
        payer_key, date_trunc('week', submission_date)::DATE AS week_start,
        count(*) AS line_count, count(*) FILTER (has_denial_history) AS denied_lines
    FROM fct_claims
    WHERE payer_key IS NOT NULL AND submission_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        this.*,
        ifnull(sum(earlier.line_count), 0)::BIGINT AS baseline_lines,
        ifnull(sum(earlier.denied_lines), 0)::BIGINT AS baseline_denied
    FROM weekly this
    LEFT JOIN weekly earlier ON earlier.payer_key = this.payer_key AND this.week_start - earlier.week_start BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT
    *,
    (round(10000 * denied_lines / line_count) / 100)::DECIMAL(18,2) AS denial_pct,
    (round(10000 * baseline_denied / nullif(baseline_lines, 0)) / 100)::DECIMAL(18,2) AS baseline_pct,
    denied_lines >= 5 AND baseline_lines >= 20 AND denied_lines * baseline_lines >= 2 * baseline_denied * line_count AS is_spike
FROM compared
