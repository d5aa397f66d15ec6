SELECT * FROM denial_batches QUALIFY run_no = max(run_no) OVER (PARTITION BY denial_id)
