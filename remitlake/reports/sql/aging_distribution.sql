SELECT aging_bucket, aging_bucket_sort, count(*) AS claim_count, sum(outstanding_balance)::DECIMAL(18,2) AS balance
FROM fct_aging
GROUP BY ALL
