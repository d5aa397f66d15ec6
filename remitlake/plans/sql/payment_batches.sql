-- What each of three scheduled runs writes to the payment fact.
WITH run_1 AS (SELECT *, 1 AS run_no FROM fct_payments_on_2025_01_01),
run_2 AS (
    FROM run_1 UNION ALL
    SELECT *, 2 FROM fct_payments_on_2025_04_01 WHERE (_loaded_at <= (SELECT max(_loaded_at) FROM run_1)) IS NOT TRUE
)
FROM run_2 UNION ALL
SELECT *, 3 FROM fct_payments WHERE (_loaded_at <= (SELECT max(_loaded_at) FROM run_2)) IS NOT TRUE
