SELECT * FROM payment_batches QUALIFY run_no = max(run_no) OVER (PARTITION BY payment_id)
