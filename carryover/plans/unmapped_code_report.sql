-- Legacy codes used by the data (after the export's defaults) that no mapping line translates.
WITH mapping AS (
    SELECT domain, source_id, arg_min(target, ordinal) AS target, min(ordinal) AS ordinal
    FROM (
        SELECT CASE
                 WHEN sheet = 'Candidate Data Mapping' AND lower(rtrim(key1)) = 'gender' THEN 'Gender'
                 WHEN sheet = 'Candidate Data Mapping' AND lower(rtrim(key1)) = 'race' THEN 'Race'
                 WHEN sheet = 'Candidate Data Mapping' AND lower(rtrim(key1)) = 'sourcereferringtype' THEN 'SourceReferringType'
                 WHEN sheet = 'Candidate Data Mapping' AND lower(rtrim(key1)) = 'ofccppreofferdisabilitystatus' THEN 'OFCCPPreOfferDisabilityStatus'
                 WHEN sheet = 'Candidate Data Mapping' AND lower(rtrim(key1)) = 'ofccpveteranstatus' THEN 'OFCCPVeteranStatus'
                 WHEN sheet = 'Requisition Data Mapping' AND lower(rtrim(key1)) = 'reqstatus' THEN 'ReqStatus'
                 WHEN sheet = 'Requisition Data Mapping' AND lower(rtrim(key1)) = 'employmenttype' THEN 'EmploymentType'
                 WHEN sheet = 'Requisition Data Mapping' AND lower(rtrim(key1)) = 'jobcategory' THEN 'JobCategory'
                 WHEN sheet = 'Requisition Data Mapping' AND lower(rtrim(key1)) = 'education' THEN 'Education'
                 WHEN sheet = 'Requisition Data Mapping' AND lower(rtrim(key1)) = 'experience' THEN 'Experience'
               END AS domain,
               try_cast(trim(key2) AS BIGINT) AS source_id,
               coalesce(value1, '') AS target,
               ordinal
        FROM sheet_rows
        WHERE key1 IS NOT NULL
    ) s
    WHERE domain IS NOT NULL AND source_id IS NOT NULL
    GROUP BY domain, source_id
),
lab AS (SELECT DISTINCT list_name, value_id FROM lookups WHERE locale_id = 1),
cand_race AS (
    SELECT DISTINCT cand_id, race_type_id FROM (
        SELECT cand_id,
               unnest(CASE WHEN race_type_ids IS NULL OR len(race_type_ids) = 0
                           THEN [NULL::BIGINT] ELSE race_type_ids END) AS race_type_id
        FROM candidates) x
),
uses AS (
    SELECT 'Gender' AS domain, coalesce(gender_type_id, 1) AS source_id FROM candidates
    UNION ALL
    SELECT 'Race', coalesce(race_type_id, 1) FROM cand_race
    UNION ALL
    SELECT 'OFCCPPreOfferDisabilityStatus',
           CASE WHEN EXISTS (SELECT 1 FROM lab WHERE list_name = 'DisabilityStatus' AND value_id = c.disability_status_id)
                THEN c.disability_status_id ELSE 0 END FROM candidates c
    UNION ALL
    SELECT 'OFCCPVeteranStatus',
           CASE WHEN EXISTS (SELECT 1 FROM lab WHERE list_name = 'VeteranStatus' AND value_id = c.veteran_status_id)
                THEN c.veteran_status_id ELSE 0 END FROM candidates c
    UNION ALL
    SELECT 'SourceReferringType', source_referring_type_id FROM profiles
    UNION ALL SELECT 'ReqStatus', req_status_id FROM requisitions
    UNION ALL SELECT 'EmploymentType', emp_duration_type_id FROM requisitions
    UNION ALL SELECT 'JobCategory', position_category_id FROM requisitions
    UNION ALL SELECT 'Education', education_type_id FROM requisitions
    UNION ALL SELECT 'Experience', experience_type_id FROM requisitions
)
SELECT u.domain, u.source_id, count(*) AS rows_using
FROM uses u
WHERE u.source_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mapping m WHERE m.domain = u.domain AND m.source_id = u.source_id)
GROUP BY u.domain, u.source_id
