WITH RECURSIVE enrolled AS (
    SELECT * FROM stg_providers QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY _loaded_at DESC) = 1
),
links AS (
    SELECT provider_id, 'npi ' || npi AS link FROM enrolled WHERE npi <> ''
    UNION ALL SELECT provider_id, 'tax ' || tax_id FROM enrolled WHERE tax_id <> ''
),
reached (origin, provider_id) AS (
    SELECT provider_id, provider_id FROM enrolled
    UNION
    SELECT origin, other.provider_id FROM reached JOIN links USING (provider_id) JOIN links other USING (link)
)
SELECT
    provider_id,
    group_id,
    count(*) OVER members AS group_size,
    ifnull(sum(billed) OVER members, 0)::DECIMAL(18,2) AS group_billed
FROM (SELECT provider_id, min(origin) AS group_id FROM reached GROUP BY provider_id)
LEFT JOIN (SELECT provider_id, sum(billed_amount) AS billed FROM current_lines GROUP BY provider_id) USING (provider_id)
WINDOW members AS (PARTITION BY group_id)
