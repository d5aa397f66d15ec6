WITH ids (model_name, column_name, id) AS (
    SELECT 'stg_denials', 'denial_id', denial_id FROM stg_denials
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM stg_payments
    UNION ALL SELECT 'stg_providers', 'provider_id', provider_id FROM stg_providers
    UNION ALL SELECT 'stg_payers', 'payer_id', payer_id FROM stg_payers
    UNION ALL SELECT 'stg_patients', 'patient_id', patient_id FROM stg_patients
    UNION ALL SELECT 'stg_procedures', 'procedure_code', procedure_code FROM stg_procedures
),
id_tests AS (
    SELECT model_name, column_name, sum(if(id IS NULL, ifnull(n, 0), 0)) AS missing, count(id) FILTER (n > 1) AS repeated
    FROM (
        VALUES ('stg_denials', 'denial_id'), ('stg_payments', 'payment_id'), ('stg_providers', 'provider_id'),
            ('stg_payers', 'payer_id'), ('stg_patients', 'patient_id'), ('stg_procedures', 'procedure_code')
    ) tested (model_name, column_name)
    LEFT JOIN (SELECT *, count(*) AS n FROM ids GROUP BY ALL) USING (model_name, column_name)
    GROUP BY ALL
),
results (model_name, test_name, column_name, failures) AS (
    SELECT model_name, 'not_null', column_name, missing FROM id_tests
    UNION ALL SELECT model_name, 'unique', column_name, repeated FROM id_tests
    UNION ALL SELECT 'stg_claims', 'not_null', 'claim_id', count(*) - count(claim_id) FROM stg_claims
    UNION ALL SELECT 'stg_claims', 'not_null', 'claim_line_id', count(*) - count(claim_line_id) FROM stg_claims
    UNION ALL SELECT 'stg_claims', 'not_null', 'billed_amount', count(*) - count(billed_amount) FROM stg_claims
    UNION ALL SELECT 'stg_claims', 'not_null', 'service_date', count(*) - count(service_date) FROM stg_claims
    UNION ALL SELECT 'stg_denials', 'not_null', 'claim_id', count(*) - count(claim_id) FROM stg_denials
    UNION ALL SELECT 'stg_denials', 'not_null', 'denied_amount', count(*) - count(denied_amount) FROM stg_denials
    UNION ALL SELECT 'stg_payments', 'not_null', 'paid_amount', count(*) - count(paid_amount) FROM stg_payments
    UNION ALL SELECT 'stg_claims', 'between', 'billed_amount', count(*) FROM stg_claims
        WHERE billed_amount NOT BETWEEN 0 AND 999999
    UNION ALL SELECT 'stg_denials', 'between', 'denied_amount', count(*) FROM stg_denials WHERE denied_amount < 0
    UNION ALL SELECT 'stg_payments', 'between', 'paid_amount', count(*) FROM stg_payments WHERE paid_amount < 0
    UNION ALL SELECT 'stg_claims', 'accepted_values', 'claim_status', count(*) FROM stg_claims
        WHERE claim_status NOT IN ('submitted', 'accepted', 'denied', 'paid', 'appealed')
    UNION ALL SELECT 'stg_denials', 'accepted_values', 'appeal_status', count(*) FROM stg_denials
        WHERE appeal_status NOT IN ('none', 'submitted', 'in_review', 'overturned', 'upheld')
    UNION ALL SELECT 'stg_payments', 'accepted_values', 'payment_method', count(*) FROM stg_payments
        WHERE payment_method NOT IN ('eft', 'check', 'virtual_card')
)
SELECT * REPLACE (failures::BIGINT AS failures), failures = 0 AS passed FROM results
