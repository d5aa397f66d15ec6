WITH records AS (
    SELECT
        *,
        len(fields) - list_count(fields) AS gaps,
        list_sum(list_transform(fields, lambda field, i: if(layout[i] = 'n', try_cast(field AS DECIMAL(12,4)), 0))) AS numbers
    FROM csv_records
    WHERE NOT is_lookup
)
SELECT
    source_name,
    count(*) FILTER (well_formed) AS loaded_rows,
    count(*) FILTER (NOT well_formed) AS rejected_rows,
    sum(if(well_formed, gaps, 0))::BIGINT AS null_fields,
    sum(if(well_formed, numbers, 0))::DECIMAL(22,4) AS number_total,
    max(try_cast(fields[-1] AS TIMESTAMP)) FILTER (well_formed) AS last_loaded_at
FROM unnest(['claims', 'denials', 'payments', 'providers', 'payers', 'patients', 'procedure_codes']) source (source_name)
LEFT JOIN records USING (source_name)
GROUP BY source_name
