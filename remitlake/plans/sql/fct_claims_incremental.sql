SELECT * FROM claim_batches QUALIFY run_no = max(run_no) OVER (PARTITION BY claim_id, claim_line_id)
