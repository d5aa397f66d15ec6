WITH volumes (source_name, row_count, last_loaded_at) AS (
    SELECT 'claims', count(*), max(_loaded_at) FROM claims
    UNION ALL SELECT 'denials', count(*), max(_loaded_at) FROM denials
    UNION ALL SELECT 'payments', count(*), max(_loaded_at) FROM payments
    UNION ALL SELECT 'providers', count(*), max(_loaded_at) FROM providers
    UNION ALL SELECT 'payers', count(*), max(_loaded_at) FROM payers
    UNION ALL SELECT 'patients', count(*), max(_loaded_at) FROM patients
    UNION ALL SELECT 'procedure_codes', count(*), max(_loaded_at) FROM procedure_codes
)
SELECT
    * EXCLUDE (age),
    floor(age)::BIGINT AS age_seconds,
    if(age <= 24 * 3600, 'pass', if(age <= 48 * 3600, 'warn', 'error')) AS status
FROM (SELECT *, date_diff('microsecond', last_loaded_at, (FROM as_of)::TIMESTAMP) / 1000000 AS age FROM volumes)
