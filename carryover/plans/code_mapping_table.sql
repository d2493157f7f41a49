-- One translation per (domain, legacy id) from the two code mapping sheets; lowest ordinal wins.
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
SELECT domain, source_id, target, ordinal FROM mapping
