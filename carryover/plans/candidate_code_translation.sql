-- Candidate and profile codes translated through the mapping sheet, one row per profile and race.
WITH
mapping AS (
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
)
,
lab AS (SELECT DISTINCT list_name, value_id FROM lookups WHERE locale_id = 1),
cand_race AS (
    SELECT DISTINCT cand_id, race_type_id FROM (
        SELECT cand_id,
               unnest(CASE WHEN race_type_ids IS NULL OR len(race_type_ids) = 0
                           THEN [NULL::BIGINT] ELSE race_type_ids END) AS race_type_id
        FROM candidates) x
),
cand AS (
    SELECT c.cand_id, cr.race_type_id,
           (SELECT target FROM mapping WHERE domain = 'Gender' AND source_id = coalesce(c.gender_type_id, 1)) AS GENDER,
           (SELECT target FROM mapping WHERE domain = 'Race' AND source_id = coalesce(cr.race_type_id, 1)) AS Ethnicity,
           (SELECT target FROM mapping WHERE domain = 'OFCCPVeteranStatus'
              AND source_id = CASE WHEN EXISTS (SELECT 1 FROM lab WHERE list_name = 'VeteranStatus' AND value_id = c.veteran_status_id)
                                   THEN c.veteran_status_id ELSE 0 END) AS VeteranStatus,
           (SELECT target FROM mapping WHERE domain = 'OFCCPPreOfferDisabilityStatus'
              AND source_id = CASE WHEN EXISTS (SELECT 1 FROM lab WHERE list_name = 'DisabilityStatus' AND value_id = c.disability_status_id)
                                   THEN c.disability_status_id ELSE 0 END) AS DISABILITY
    FROM candidates c JOIN cand_race cr ON cr.cand_id = c.cand_id
)
SELECT p.cand_profile_id, p.cand_id, x.race_type_id, x.GENDER, x.Ethnicity, x.VeteranStatus, x.DISABILITY,
       (SELECT target FROM mapping WHERE domain = 'SourceReferringType' AND source_id = p.source_referring_type_id) AS source
FROM profiles p JOIN cand x ON x.cand_id = p.cand_id
