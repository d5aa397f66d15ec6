WITH marked AS (
    SELECT
        *,
        (service_date - lag(service_date) OVER (PARTITION BY patient_id ORDER BY service_date) <= 30) IS NOT TRUE AS starts
    FROM current_lines
    WHERE patient_id IS NOT NULL AND service_date IS NOT NULL
)
SELECT
    patient_id, episode_no,
    min(service_date) AS first_service_date,
    max(service_date) AS last_service_date,
    count(*) AS line_count,
    count(DISTINCT claim_id) AS claim_count,
    count(DISTINCT provider_id) AS provider_count,
    ifnull(sum(billed_amount), 0)::DECIMAL(18,2) AS total_billed
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY patient_id ORDER BY service_date)::INT AS episode_no FROM marked)
GROUP BY ALL
