-- Rows of each file of a whole migration run (mask off, cohort filter on, attachments on).
SELECT 'candidate.csv' AS output, (SELECT count(*) FROM (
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
) x) AS row_count
UNION ALL
SELECT 'cand_employment.csv' AS output, (SELECT count(*) FROM (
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
)
SELECT c.cand_id AS candid, h.cand_profile_id AS candprofileid, rtrim(h.organization) AS companyName,
       strftime(h.start_date, '%Y-%m-%d %I:%M:%S %p') AS employmentStartDate, strftime(h.end_date, '%Y-%m-%d %I:%M:%S %p') AS employmentEndDate
FROM profile_history h JOIN prof_cohort c ON c.cand_profile_id = h.cand_profile_id
WHERE h.kind = 'employment'
) x) AS row_count
UNION ALL
SELECT 'cand_education.csv' AS output, (SELECT count(*) FROM (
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
)
SELECT c.cand_id AS candid, h.cand_profile_id AS candprofileid, rtrim(h.organization) AS collegeName,
       rtrim(h.degree) AS collegeDegree, rtrim(h.major) AS collegeMajor,
       strftime(h.graduation_date, '%Y-%m-%d %I:%M:%S %p') AS graduationDate
FROM profile_history h JOIN prof_cohort c ON c.cand_profile_id = h.cand_profile_id
WHERE h.kind = 'education'
  AND h.cand_profile_id IN (SELECT cand_profile_id FROM profiles WHERE is_static = false)
) x) AS row_count
UNION ALL
SELECT 'requisition.csv' AS output, (SELECT count(*) FROM (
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
choice AS (
    SELECT max(CASE WHEN key2 = 'Department' THEN 1 ELSE 0 END) AS dept,
           max(CASE WHEN key2 = 'MinSalary' THEN 1 ELSE 0 END) AS minsal,
           max(CASE WHEN key2 = 'MaxSalary' THEN 1 ELSE 0 END) AS maxsal
    FROM sheet_rows
    WHERE sheet = 'Req - Core to Core' AND lower(rtrim(include)) = 'yes' AND value1 = 'Requisition Custom'
),
lab AS (SELECT DISTINCT list_name, value_id, display_text, city, state_province, country_code FROM lookups WHERE locale_id = 1),
pipes AS (
    SELECT lower(rtrim(key1)) AS k1, arg_min(value1, ordinal) AS pipeline
    FROM sheet_rows WHERE sheet = 'Workflow Mapping' AND key1 IS NOT NULL GROUP BY 1
),
rows AS (
    SELECT DISTINCT
           rtrim(r.client_req_id) AS CLIENTREQID,
           strftime(r.created_on, '%Y-%m-%d %I:%M:%S %p') AS CREATEDON,
           u.first_name || ' ' || u.last_name AS CREATE_USER,
           r.description AS DESCRIPTION,
           e.display_text AS EducationType,
           strftime(r.recruit_start_date, '%b') || ' ' || lpad(CAST(day(r.recruit_start_date) AS VARCHAR), 2, ' ') || ' ' || strftime(r.recruit_start_date, '%Y') || ' ' || lpad(CAST(CASE WHEN hour(r.recruit_start_date) % 12 = 0 THEN 12 ELSE hour(r.recruit_start_date) % 12 END AS VARCHAR), 2, ' ') || ':' || strftime(r.recruit_start_date, '%M') || CASE WHEN hour(r.recruit_start_date) < 12 THEN 'AM' ELSE 'PM' END AS RECRUITSTARTDATE,
           strftime(r.recruit_end_date, '%b') || ' ' || lpad(CAST(day(r.recruit_end_date) AS VARCHAR), 2, ' ') || ' ' || strftime(r.recruit_end_date, '%Y') || ' ' || lpad(CAST(CASE WHEN hour(r.recruit_end_date) % 12 = 0 THEN 12 ELSE hour(r.recruit_end_date) % 12 END AS VARCHAR), 2, ' ') || ':' || strftime(r.recruit_end_date, '%M') || CASE WHEN hour(r.recruit_end_date) < 12 THEN 'AM' ELSE 'PM' END AS RECRUITENDDATE,
           l.city AS CITY, l.country_code AS COUNTRYCODE, l.display_text AS LOCATIONDISPLAYTEXT,
           l.state_province AS STATEPROVINCE,
           r.title AS TITLE,
           pp.pipeline AS WORKFLOWDISPLAYTEXT,
           e.display_text AS EDUCATIONDISPLAYTEXT,
           strftime(r.modified_on, '%Y-%m-%d %I:%M:%S %p') AS MODIFIEDON,
           (SELECT target FROM mapping WHERE domain = 'ReqStatus' AND source_id = r.req_status_id) AS ReqStatus,
       (SELECT target FROM mapping WHERE domain = 'EmploymentType' AND source_id = r.emp_duration_type_id) AS POSITIONTYPE,
       (SELECT target FROM mapping WHERE domain = 'JobCategory' AND source_id = r.position_category_id) AS POSITIONCATEGORY,
       (SELECT target FROM mapping WHERE domain = 'Education' AND source_id = r.education_type_id) AS EDUCATION,
       (SELECT target FROM mapping WHERE domain = 'Experience' AND source_id = r.experience_type_id) AS EXPIERENCE,
           CASE WHEN ch.dept = 1 THEN r.department ELSE NULL END AS DEPARTMENT,
       CAST(CASE WHEN ch.minsal = 1 THEN r.cf_min_salary ELSE r.salary_low END AS DECIMAL(19, 4)) AS SalaryLow,
       CAST(CASE WHEN ch.maxsal = 1 THEN r.cf_max_salary ELSE r.salary_high END AS DECIMAL(19, 4)) AS SalaryHigh
    FROM requisitions r
    JOIN staff_users u ON u.user_id = r.created_by_user_id
    JOIN lab w ON w.list_name = 'Workflow' AND w.value_id = r.workflow_id
    JOIN lab l ON l.list_name = 'Location' AND l.value_id = r.location_id
    JOIN lab s ON s.list_name = 'ReqStatus' AND s.value_id = r.req_status_id
    LEFT JOIN lab e ON e.list_name = 'EducationType' AND e.value_id = r.education_type_id
    LEFT JOIN pipes pp ON pp.k1 = lower(rtrim(w.display_text))
    CROSS JOIN choice ch
    WHERE r.req_id <> 1 AND r.req_id IN (SELECT req_id FROM req_cohort)
)
SELECT CLIENTREQID, CREATEDON, CREATE_USER, regexp_replace(regexp_replace(DESCRIPTION, '<[^>\n]*>', '', 'g'), '&[^;\n]*;', '', 'g') AS DESCRIPTION,
       EducationType, RECRUITSTARTDATE, RECRUITENDDATE, CITY, COUNTRYCODE, LOCATIONDISPLAYTEXT, STATEPROVINCE,
       TITLE, WORKFLOWDISPLAYTEXT, EDUCATIONDISPLAYTEXT, MODIFIEDON, ReqStatus, EDUCATION, EXPIERENCE,
       POSITIONTYPE, POSITIONCATEGORY, DEPARTMENT, SalaryLow, SalaryHigh
FROM rows
) x) AS row_count
UNION ALL
SELECT 'conditional_mapping_rule.csv' AS output, (SELECT count(*) FROM (
WITH sv AS (SELECT DISTINCT list_name, value_id, code, display_text, is_active, parent_list, parent_value_id
       FROM lookups WHERE locale_id = 1),
sh AS (
    SELECT c.field_def_id AS h, c.pick_list AS c_list, c.label AS c_label, p.pick_list AS p_list, p.label AS p_label
    FROM field_defs c JOIN field_defs p ON p.field_def_id = c.parent_field_def_id
    WHERE c.hierarchy_type = 2 AND c.label IS NOT NULL AND c.pick_list IS NOT NULL
      AND p.data_area = 'REQ_CORE' AND p.pick_list <> 'BackgroundCheckPackage' AND p.label IS NOT NULL
),
edges AS (
    SELECT sh.h, u.value_id AS u_id, u.code AS u_code, u.display_text AS u_label, u.is_active AS u_active,
           cv.value_id AS v_id, cv.code AS v_code, cv.display_text AS v_label, cv.is_active AS v_active,
           sh.p_label, sh.c_label
    FROM sh
    JOIN sv cv ON cv.list_name = sh.c_list
    JOIN sv u ON u.list_name = sh.p_list AND cv.parent_list = sh.p_list AND cv.parent_value_id = u.value_id
),
sublist AS (
    SELECT u_id AS ParentRMSID, u_code AS ParentRMSCode, p_label AS Parent, v_id AS ChildRMSID, v_code AS ChildRMSCode,
           c_label AS Child, u_label AS ParentValue, u_active AS ParentActive, v_label AS ChildValue,
           v_active AS ChildActive, 'Sublist' AS RelationshipType
    FROM edges
    UNION ALL
    SELECT u.value_id, u.code, sh.p_label, NULL, '', '', u.display_text, u.is_active, '', false, 'Sublist'
    FROM sh JOIN sv u ON u.list_name = sh.p_list
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.h = sh.h AND e.u_id = u.value_id)
    UNION ALL
    SELECT NULL, '', '', cv.value_id, cv.code, sh.c_label, '', false, cv.display_text, cv.is_active, 'Sublist'
    FROM sh JOIN sv cv ON cv.list_name = sh.c_list
    WHERE NOT COALESCE(cv.parent_list = sh.p_list AND cv.parent_value_id IS NOT NULL, false)
),
av AS (SELECT DISTINCT * FROM lookups WHERE locale_id = 1),
ah AS (
    SELECT c.autopop_column, c.label AS c_label, p.pick_list AS p_list, p.label AS p_label
    FROM field_defs c JOIN field_defs p ON p.field_def_id = c.parent_field_def_id
    WHERE c.hierarchy_type = 4 AND c.label IS NOT NULL AND c.autopop_column IS NOT NULL
      AND p.label IS NOT NULL AND p.pick_list <> 'BackgroundCheckPackage'
),
autopop AS (
    SELECT v.value_id AS ParentRMSID, v.code AS ParentRMSCode, ah.p_label AS Parent, v.value_id AS ChildRMSID,
           v.code AS ChildRMSCode, ah.c_label AS Child, v.display_text AS ParentValue, v.is_active AS ParentActive,
           CASE lower(ah.autopop_column)
             WHEN 'list_name' THEN CAST(v.list_name AS VARCHAR)
             WHEN 'value_id' THEN CAST(v.value_id AS VARCHAR)
             WHEN 'locale_id' THEN CAST(v.locale_id AS VARCHAR)
             WHEN 'code' THEN CAST(v.code AS VARCHAR)
             WHEN 'display_text' THEN CAST(v.display_text AS VARCHAR)
             WHEN 'is_active' THEN CASE WHEN v.is_active THEN '1' WHEN NOT v.is_active THEN '0' END
             WHEN 'parent_list' THEN CAST(v.parent_list AS VARCHAR)
             WHEN 'parent_value_id' THEN CAST(v.parent_value_id AS VARCHAR)
             WHEN 'city' THEN CAST(v.city AS VARCHAR)
             WHEN 'state_province' THEN CAST(v.state_province AS VARCHAR)
             WHEN 'country_code' THEN CAST(v.country_code AS VARCHAR)
           END AS ChildValue,
           v.is_active AS ChildActive, 'AutoPop' AS RelationshipType
    FROM ah JOIN av v ON v.list_name = ah.p_list
),
in_h AS (
    SELECT field_def_id AS id FROM field_defs WHERE parent_field_def_id IS NOT NULL
    UNION
    SELECT parent_field_def_id FROM field_defs WHERE parent_field_def_id IS NOT NULL
),
tv AS (SELECT DISTINCT list_name, value_id, code, display_text, is_active FROM lookups WHERE locale_id = 1),
sf AS (SELECT * FROM field_defs WHERE label IS NOT NULL AND pick_list IS NOT NULL
       AND field_def_id NOT IN (SELECT id FROM in_h)),
chosen AS (
    SELECT DISTINCT s.sheet, sf.label, sf.pick_list
    FROM sheet_rows s JOIN sf ON lower(rtrim(sf.code)) = lower(rtrim(s.key1))
    WHERE s.sheet IN ('Req - Core to Custom', 'Req - Custom to Custom') AND lower(rtrim(s.include)) = 'yes'
      AND s.value2 IS NOT NULL AND lower(rtrim(s.value2)) <> 'null'
),
standalone AS (
    SELECT v.value_id AS ParentRMSID, rtrim(v.code) AS ParentRMSCode, c.label AS Parent, NULL::BIGINT AS ChildRMSID,
           '' AS ChildRMSCode, '' AS Child, v.display_text AS ParentValue, v.is_active AS ParentActive,
           '' AS ChildValue, false AS ChildActive, 'Sublist' AS RelationshipType
    FROM chosen c JOIN tv v ON v.list_name = c.pick_list
)
SELECT * FROM sublist UNION ALL SELECT * FROM autopop UNION ALL SELECT * FROM standalone
) x) AS row_count
UNION ALL
SELECT 'custom_fields.csv' AS output, (SELECT count(*) FROM (
WITH in_h AS (
    SELECT field_def_id AS id FROM field_defs WHERE parent_field_def_id IS NOT NULL
    UNION
    SELECT parent_field_def_id FROM field_defs WHERE parent_field_def_id IS NOT NULL
),
fd AS (SELECT * FROM field_defs WHERE label IS NOT NULL),
outside AS (SELECT * FROM fd WHERE field_def_id NOT IN (SELECT id FROM in_h)),
core AS (
    SELECT o.label, s.value2 FROM outside o JOIN sheet_rows s ON lower(rtrim(o.code)) = lower(rtrim(s.key1))
    WHERE s.sheet = 'Req - Core to Custom' AND lower(rtrim(s.include)) = 'yes'
),
custom AS (
    SELECT o.label, s.value2 FROM outside o JOIN sheet_rows s ON lower(rtrim(o.code)) = lower(rtrim(s.key1))
    WHERE s.sheet = 'Req - Custom to Custom' AND lower(rtrim(s.include)) = 'yes'
),
p1 AS (
    SELECT DISTINCT label AS displaytext, CASE WHEN field_def_id = 0 THEN 'NO' ELSE 'YES' END AS condField
    FROM fd
    WHERE data_area = 'REQ_CORE' AND field_def_id IN (SELECT id FROM in_h) AND data_type IS NOT NULL AND has_gui
      AND NOT starts_with(lower(label), 'background check')
),
p2 AS (SELECT DISTINCT label AS displaytext, 'YES' AS condField FROM core
       WHERE value2 IS NOT NULL AND lower(rtrim(value2)) <> 'null'),
p3 AS (SELECT DISTINCT label AS displaytext, 'NO' AS condField FROM core WHERE lower(rtrim(value2)) = 'null'),
p4 AS (SELECT DISTINCT label AS displaytext,
              CASE WHEN lower(rtrim(value2)) = 'null' THEN 'NO' ELSE 'YES' END AS condField FROM custom)
SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3 UNION ALL SELECT * FROM p4
) x) AS row_count
UNION ALL
SELECT 'requisition_user_role.csv' AS output, (SELECT count(*) FROM (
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
lab AS (SELECT DISTINCT list_name, value_id, display_text FROM lookups WHERE locale_id = 1),
entries AS (
    SELECT r.req_id, rtrim(r.client_req_id) AS clientReqID, s.user_id, s.role_type_id, s.is_primary
    FROM (SELECT req_id, client_req_id, unnest(staff) AS s FROM requisitions
          WHERE req_id <> 1 AND req_id IN (SELECT req_id FROM req_cohort)) r
),
dual AS (
    SELECT DISTINCT a.req_id, a.clientReqID, a.user_id
    FROM entries a JOIN entries b ON a.req_id = b.req_id AND a.user_id = b.user_id
    WHERE a.role_type_id = 3 AND a.is_primary AND b.role_type_id = 4 AND b.is_primary
),
branch_a AS (
    SELECT DISTINCT e.clientReqID, u.email, rl.display_text AS role, tl.display_text AS type
    FROM entries e
    JOIN staff_users u ON u.user_id = e.user_id
    JOIN lab rl ON rl.list_name = 'Role' AND rl.value_id = u.role_id
    JOIN lab tl ON tl.list_name = 'RoleType' AND tl.value_id = e.role_type_id
    WHERE e.is_primary AND e.role_type_id IN (3, 4)
      AND list_contains(u.role_type_ids, e.role_type_id)
      AND e.req_id NOT IN (SELECT req_id FROM dual)
),
branch_b AS (
    SELECT DISTINCT d.clientReqID, u.email, rl.display_text AS role, 'Recruiter' AS type
    FROM dual d
    JOIN staff_users u ON u.user_id = d.user_id
    JOIN lab rl ON rl.list_name = 'Role' AND rl.value_id = u.role_id
)
SELECT * FROM branch_a
UNION ALL
SELECT * FROM branch_b
) x) AS row_count
UNION ALL
SELECT 'custom_fields_cand.csv' AS output, (SELECT count(*) FROM (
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
)
SELECT a.cand_profile_id
FROM applications a
JOIN requisitions r ON r.req_id = a.req_id
JOIN profiles p ON p.cand_profile_id = a.cand_profile_id
JOIN candidates c ON c.cand_id = p.cand_id
LEFT JOIN post_offer_veterans v ON v.cand_id = c.cand_id
WHERE a.cand_profile_id IN (SELECT cand_profile_id FROM prof_cohort)
) x) AS row_count
UNION ALL
SELECT 'custom_fields_req.csv' AS output, (SELECT count(*) FROM (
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
)
SELECT r.req_id FROM requisitions r WHERE r.req_id IN (SELECT req_id FROM req_cohort)
) x) AS row_count
UNION ALL
SELECT 'emails.csv' AS output, (SELECT count(*) FROM (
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
msg AS (SELECT * FROM messages WHERE organization_id = 1),
rc AS (SELECT message_id, unnest(candidate_ids) AS cand_id FROM msg),
rq AS (SELECT message_id, unnest(req_ids) AS req_id FROM msg),
pairs AS (
    SELECT DISTINCT rc.message_id, rc.cand_id, rq.req_id FROM rc JOIN rq ON rq.message_id = rc.message_id
    WHERE rc.cand_id IS NOT NULL AND rc.cand_id <> 0 AND rq.req_id IS NOT NULL AND rq.req_id <> 0
),
rows AS (
    SELECT DISTINCT pr.cand_id AS candid, c.cand_profile_id AS candprofileid,
           m.subject AS subject, m.sent_on, replace(replace(m.body_text, chr(13), ''), chr(10), '') AS bodyText, replace(replace(m.body_html, chr(13), ''), chr(10), '') AS bodyHTML
    FROM pairs pr
    JOIN msg m ON m.message_id = pr.message_id
    JOIN applications a ON a.req_id = pr.req_id
    JOIN prof_cohort c ON c.cand_profile_id = a.cand_profile_id AND c.cand_id = pr.cand_id
)
SELECT candid, candprofileid, subject, strftime(sent_on, '%Y-%m-%d %I:%M:%S %p') AS sentOn, bodyText,
       CASE WHEN bodyHTML IS NULL OR bodyHTML = '' THEN ' ' ELSE bodyHTML END AS bodyHTML
FROM rows
) x) AS row_count
UNION ALL
SELECT 'attachments.csv' AS output, (SELECT count(*) FROM (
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
canon AS (
    SELECT a.cand_attachment_id, a.cand_id, a.content_hash, a.file_name, a.attachment_type_id, a.created_on,
           CASE WHEN a.content_hash IS NULL THEN a.cand_attachment_id
                ELSE max(a.cand_attachment_id) OVER (PARTITION BY a.cand_id, a.content_hash) END AS canonical_id
    FROM attachments a
),
paths AS (
    SELECT cand_attachment_id, cand_id, canonical_id, file_name, attachment_type_id, created_on,
           CASE WHEN file_name IS NULL THEN NULL WHEN strpos(rtrim(file_name), '.') = 0 THEN '' ELSE regexp_extract(rtrim(file_name), '(\.[^.]*)$', 1) END AS extension,
           'CandAttachments\' || cand_id || '\' || cand_id || '_' || cand_attachment_id || (CASE WHEN file_name IS NULL THEN NULL WHEN strpos(rtrim(file_name), '.') = 0 THEN '' ELSE regexp_extract(rtrim(file_name), '(\.[^.]*)$', 1) END) AS own_path,
           'CandAttachments\' || cand_id || '\' || cand_id || '_' || canonical_id || (CASE WHEN file_name IS NULL THEN NULL WHEN strpos(rtrim(file_name), '.') = 0 THEN '' ELSE regexp_extract(rtrim(file_name), '(\.[^.]*)$', 1) END) AS canonical_path
    FROM canon
),
near AS (
    SELECT p.cand_id, p.cand_profile_id, a.cand_attachment_id
    FROM profiles p JOIN attachments a ON a.cand_id = p.cand_id
    WHERE a.created_on >= p.created_on - INTERVAL 5 MINUTE AND a.created_on <= p.created_on + INTERVAL 5 MINUTE
),
apps AS (
    SELECT DISTINCT a.cand_profile_id, a.req_id, rtrim(r.client_req_id) AS CLIENTREQID
    FROM applications a JOIN requisitions r ON r.req_id = a.req_id
),
half1 AS (
    SELECT DISTINCT n.cand_id, c.canonical_id AS cand_attachment_id, ap.req_id
    FROM near n
    JOIN prof_cohort pc ON pc.cand_profile_id = n.cand_profile_id
    JOIN canon c ON c.cand_attachment_id = n.cand_attachment_id
    JOIN apps ap ON ap.cand_profile_id = n.cand_profile_id
),
half2 AS (
    SELECT DISTINCT c.cand_id, c.canonical_id AS cand_attachment_id, ap.req_id
    FROM canon c
    JOIN prof_cohort pc ON pc.cand_id = c.cand_id
    JOIN apps ap ON ap.cand_profile_id = pc.cand_profile_id
    WHERE c.cand_attachment_id IN (SELECT resume_attachment_id FROM profiles WHERE resume_attachment_id IS NOT NULL)
),
links AS (SELECT * FROM half1 UNION ALL SELECT * FROM half2),
part1 AS (
    SELECT DISTINCT p.cand_id AS CANDIDATEID, p.cand_profile_id AS CANDPROFILEID, ap.CLIENTREQID,
           'CandAttachments\' || p.cand_id || '\' || p.cand_id || '_' || f.cand_attachment_id || f.extension AS filename,
           f.file_name AS UIFilename,
           CASE WHEN p.resume_id > 0 THEN 'Resume' ELSE 'MISC' END AS AttachmentType
    FROM profiles p
    JOIN paths f ON f.cand_attachment_id = p.resume_attachment_id AND f.attachment_type_id IN (SELECT value_id FROM lookups WHERE list_name = 'AttachmentType')
    JOIN apps ap ON ap.cand_profile_id = p.cand_profile_id
    WHERE p.resume_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM links l WHERE l.cand_id = p.cand_id AND l.cand_attachment_id = f.cand_attachment_id)
),
part2 AS (
    SELECT DISTINCT p.cand_id AS CANDIDATEID, p.cand_profile_id AS CANDPROFILEID, ap.CLIENTREQID,
           'Resumes\' || right(CAST(p.cand_id AS VARCHAR), 2) || '\' || p.cand_id || '_' || p.resume_id || '.htm' AS filename,
           coalesce(a.file_name, p.cand_id || '_' || p.resume_id || '.htm') AS UIFilename,
           CASE WHEN p.resume_id > 0 THEN 'Resume' ELSE 'MISC' END AS AttachmentType
    FROM profiles p
    JOIN prof_cohort pc ON pc.cand_profile_id = p.cand_profile_id
    LEFT JOIN attachments a ON a.cand_attachment_id = p.resume_attachment_id
    JOIN apps ap ON ap.cand_profile_id = p.cand_profile_id
    WHERE p.resume_id IS NOT NULL
      AND (p.resume_attachment_id IS NULL OR a.cand_attachment_id IS NULL OR a.attachment_type_id IS NULL)
),
part3 AS (
    SELECT DISTINCT pc.cand_id AS CANDIDATEID, pc.cand_profile_id AS CANDPROFILEID, ap.CLIENTREQID,
           f.own_path AS filename, f.file_name AS UIFilename, 'MISC' AS AttachmentType
    FROM prof_cohort pc
    JOIN paths f ON f.cand_id = pc.cand_id AND f.attachment_type_id IN (SELECT value_id FROM lookups WHERE list_name = 'AttachmentType')
    JOIN apps ap ON ap.cand_profile_id = pc.cand_profile_id
    WHERE f.cand_attachment_id IN (SELECT cand_attachment_id FROM links)
      AND f.cand_attachment_id NOT IN (SELECT resume_attachment_id FROM profiles WHERE resume_attachment_id IS NOT NULL)
),
part4 AS (
    SELECT DISTINCT pc.cand_id AS CANDIDATEID, pc.cand_profile_id AS CANDPROFILEID, ap.CLIENTREQID,
           f.canonical_path AS filename, f.file_name AS UIFilename, 'MISC' AS AttachmentType
    FROM prof_cohort pc
    JOIN paths f ON f.cand_id = pc.cand_id AND f.attachment_type_id IN (SELECT value_id FROM lookups WHERE list_name = 'AttachmentType')
    JOIN apps ap ON ap.cand_profile_id = pc.cand_profile_id
    WHERE f.canonical_id NOT IN (SELECT cand_attachment_id FROM links)
)
SELECT * FROM part1 UNION ALL SELECT * FROM part2 UNION ALL SELECT * FROM part3 UNION ALL SELECT * FROM part4
) x) AS row_count
