-- Specialties, spelled exactly, by the category they are reported under.
WITH categories (category, specialties) AS (
    VALUES
        ('Primary Care', ['Family Medicine', 'Internal Medicine', 'Pediatrics', 'General Practice']),
        ('Specialty', ['Cardiology', 'Orthopedics', 'Neurology', 'Oncology', 'Gastroenterology', 'Pulmonology',
            'Endocrinology', 'Rheumatology', 'Nephrology', 'Dermatology']),
        ('Surgical', ['General Surgery', 'Orthopedic Surgery', 'Cardiovascular Surgery', 'Neurosurgery']),
        ('Emergency', ['Emergency Medicine', 'Urgent Care']),
        ('Ancillary', ['Radiology', 'Pathology', 'Anesthesiology'])
)
SELECT md5(provider_id) AS provider_key, p.* EXCLUDE (tax_id, _loaded_at), ifnull(category, 'Other') AS specialty_category
FROM stg_providers p
LEFT JOIN (SELECT category, unnest(specialties) AS specialty FROM categories) USING (specialty)
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY _loaded_at DESC) = 1
