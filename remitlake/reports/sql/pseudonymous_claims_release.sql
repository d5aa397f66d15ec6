WITH billed AS (
    SELECT patient_key, patient_id, age_group, gender, if(zip_code[:3] SIMILAR TO '[0-9]{3}', zip_code[:3], NULL) AS zip3
    FROM dim_patients SEMI JOIN fct_claims USING (patient_key)
),
coarser AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY age_group, gender, zip3) < 11, NULL, zip3) AS zip3) FROM billed
),
counted AS (SELECT *, count(*) OVER (PARTITION BY age_group, gender, zip3) >= 11 AS shown FROM coarser)
SELECT
    sha256('release-1:claim:' || claim_id) AS claim_token,
    sha256('release-1:patient:' || patient_id) AS patient_token,
    year(service_date)::INT AS service_year,
    if(shown, age_group, NULL) AS age_group, if(shown, gender, NULL) AS gender, if(shown, zip3, NULL) AS zip3,
    procedure_code, diagnosis_code_primary, claim_status, billed_amount, paid_amount
FROM fct_claims
LEFT JOIN counted USING (patient_key)
