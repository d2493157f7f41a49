-- Requisition migration file: cohort requisitions with creator, labels, location, pipeline, codes and salary choice.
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
