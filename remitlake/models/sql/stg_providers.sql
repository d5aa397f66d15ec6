SELECT * REPLACE (
    trim(provider_name, ' ') AS provider_name,
    lower(trim(provider_type, ' ')) AS provider_type,
    trim(specialty, ' ') AS specialty,
    trim(practice_name, ' ') AS practice_name,
    upper(trim(practice_state, ' ')) AS practice_state
)
FROM providers
WHERE provider_id IS NOT NULL
