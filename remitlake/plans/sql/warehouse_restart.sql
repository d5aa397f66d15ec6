SELECT unnest(['recovered', 'repeated']) AS stage, * EXCLUDE (run_no) FROM warehouse_incremental_run WHERE run_no = 3
