-- Candidate migration file: one distinct row per cohort application and translated race.
WITH changed AS (
    SELECT l.req_id FROM requisition_log l
    WHERE l.log_entry_type_id = 1 AND l.created_on IS NOT NULL
    GROUP BY l.req_id
    HAVING max(l.created_on) > TIMESTAMP '2020-08-31 00:00:00'
),
req_cohort AS (
    SELECT r.req_id FROM requisitions r
    WHERE r.req_id <> 1
      AND (r.req_status_id IN (1, 2, 4, 9) OR r.req_id IN (SELECT req_id FROM changed))
),
prof_cohort AS (
    SELECT p.cand_profile_id, p.cand_id FROM profiles p
    WHERE p.cand_id IN (SELECT cand_id FROM candidates)
      AND p.cand_profile_id IN (
          SELECT a.cand_profile_id FROM applications a WHERE a.req_id IN (SELECT req_id FROM req_cohort))
),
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
),
lab AS (SELECT DISTINCT list_name, value_id, code, display_text FROM lookups WHERE locale_id = 1),
pipes AS (
    SELECT lower(rtrim(key1)) AS k1, arg_min(value1, ordinal) AS pipeline
    FROM sheet_rows WHERE sheet = 'Workflow Mapping' AND key1 IS NOT NULL GROUP BY 1
),
stages AS (
    SELECT lower(rtrim(key1)) AS k1, lower(rtrim(key2)) AS k2, arg_min(value2, ordinal) AS stage
    FROM sheet_rows WHERE sheet = 'Workflow Mapping' AND key1 IS NOT NULL AND key2 IS NOT NULL GROUP BY 1, 2
),
cand_race AS (
    SELECT DISTINCT cand_id, race_type_id FROM (
        SELECT cand_id,
               unnest(CASE WHEN race_type_ids IS NULL OR len(race_type_ids) = 0
                           THEN [NULL::BIGINT] ELSE race_type_ids END) AS race_type_id
        FROM candidates) x
),
phone AS (
    SELECT cand_id, phone FROM (
        SELECT cand_id, p.phone_id AS phone_id, p.phone AS phone,
               row_number() OVER (PARTITION BY cand_id ORDER BY p.phone_id DESC NULLS LAST) AS rn
        FROM (SELECT cand_id, unnest(phones) AS p FROM candidates) x
        WHERE p.is_primary) y
    WHERE rn = 1
),
cand AS (
    SELECT c.cand_id, cr.race_type_id,
           c.address1 || ' ' || c.address2 || ' ' || coalesce(c.city, '') || ' ' || coalesce(c.state_province, '') || ' ' || coalesce(rtrim(c.postal_code), '') || ' ' || coalesce(rtrim(k.code), '') AS ADDRESS1,
           c.primary_email AS PRIMARYEMAILADDRESS,
           c.first_name || ' ' || coalesce(c.middle_name, '') || ' ' || c.last_name AS NAME,
           coalesce(ph.phone, '') AS PHONE,
           (SELECT target FROM mapping WHERE domain = 'Gender' AND source_id = coalesce(c.gender_type_id, 1)) AS GENDER,
           (SELECT target FROM mapping WHERE domain = 'Race' AND source_id = coalesce(cr.race_type_id, 1)) AS Ethnicity,
           (SELECT target FROM mapping WHERE domain = 'OFCCPVeteranStatus'
              AND source_id = CASE WHEN EXISTS (SELECT 1 FROM lab WHERE list_name = 'VeteranStatus' AND value_id = c.veteran_status_id)
                                   THEN c.veteran_status_id ELSE 0 END) AS VeteranStatus,
           (SELECT target FROM mapping WHERE domain = 'OFCCPPreOfferDisabilityStatus'
              AND source_id = CASE WHEN EXISTS (SELECT 1 FROM lab WHERE list_name = 'DisabilityStatus' AND value_id = c.disability_status_id)
                                   THEN c.disability_status_id ELSE 0 END) AS DISABILITY
    FROM candidates c
    JOIN cand_race cr ON cr.cand_id = c.cand_id
    LEFT JOIN lab k ON k.list_name = 'Country' AND k.value_id = c.country_id
    LEFT JOIN phone ph ON ph.cand_id = c.cand_id
)
SELECT DISTINCT
       x.cand_id AS CANDID, p.cand_profile_id AS CANDPROFILEID, x.ADDRESS1,
       strftime(p.created_on, '%Y-%m-%d %I:%M:%S %p') AS CREATEDON,
       x.PRIMARYEMAILADDRESS, x.NAME,
       substring(rtrim(r.client_req_id), 1, 30) AS CLIENTREQID,
       p.source_avenue_value AS SOURCEAVENUEVALUE,
       s.stage AS FOLDER, s.stage AS FOLDERDISPLAYTEXT,
       strftime(a.created_on, '%Y-%m-%d %I:%M:%S %p') AS MODIFIEDON,
       pp.pipeline AS WORKFLOW, pp.pipeline AS WORKFLOWDISPLAYTEXT,
       x.PHONE, x.GENDER, x.Ethnicity, x.VeteranStatus, x.DISABILITY,
       (SELECT target FROM mapping WHERE domain = 'SourceReferringType' AND source_id = p.source_referring_type_id) AS source
FROM applications a
JOIN profiles p ON p.cand_profile_id = a.cand_profile_id
JOIN cand x ON x.cand_id = p.cand_id
JOIN requisitions r ON r.req_id = a.req_id AND r.req_id <> 1
JOIN lab w ON w.list_name = 'Workflow' AND w.value_id = r.workflow_id
JOIN lab f ON f.list_name = 'Folder' AND f.value_id = a.folder_id
LEFT JOIN pipes pp ON pp.k1 = lower(rtrim(w.display_text))
LEFT JOIN stages s ON s.k1 = lower(rtrim(w.display_text)) AND s.k2 = lower(rtrim(f.display_text))
WHERE p.cand_profile_id IN (SELECT cand_profile_id FROM prof_cohort)
