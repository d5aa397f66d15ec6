SELECT payer_id, aging_bucket, count(*) AS line_count, sum(outstanding_balance)::DECIMAL(18,2) AS balance
FROM fct_aging waiting
JOIN current_lines line ON line.claim_id = waiting.claim_id AND line.claim_line_id IS NOT DISTINCT FROM waiting.claim_line_id
GROUP BY ALL
