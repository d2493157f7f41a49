-- Every source row of the migration under the first reason that keeps it out of its export file.
WITH changed AS (
    SELECT l.req_id
    FROM requisition_log l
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
    SELECT p.cand_profile_id FROM profiles p
    WHERE p.cand_id IN (SELECT cand_id FROM candidates)
      AND p.cand_profile_id IN (
          SELECT a.cand_profile_id FROM applications a WHERE a.req_id IN (SELECT req_id FROM req_cohort))
),
label AS (SELECT list_name, value_id FROM lookups WHERE locale_id = 1),
named AS (
    SELECT m.message_id, c.cand_id, r.req_id
    FROM messages m, unnest(m.candidate_ids) AS c(cand_id), unnest(m.req_ids) AS r(req_id)
    WHERE m.organization_id = 1 AND c.cand_id <> 0 AND r.req_id <> 0
),
pairs AS (
    SELECT DISTINCT n.message_id, p.cand_profile_id
    FROM named n
    JOIN applications a ON a.req_id = n.req_id
    JOIN profiles p ON p.cand_profile_id = a.cand_profile_id AND p.cand_id = n.cand_id
),
traced AS (
    SELECT 'applications' AS source,
           CASE WHEN p.cand_profile_id IS NULL THEN 'no profile'
                WHEN p.cand_id IS NULL OR p.cand_id NOT IN (SELECT cand_id FROM candidates) THEN 'no candidate'
                WHEN r.req_id IS NULL THEN 'no requisition'
                WHEN a.req_id = 1 THEN 'placeholder'
                WHEN a.folder_id NOT IN (SELECT value_id FROM label WHERE list_name = 'Folder')
                     OR r.workflow_id IS NULL
                     OR r.workflow_id NOT IN (SELECT value_id FROM label WHERE list_name = 'Workflow') THEN 'no label'
                WHEN a.cand_profile_id NOT IN (SELECT cand_profile_id FROM prof_cohort) THEN 'outside cohort'
                ELSE 'exported' END AS outcome
    FROM applications a
    LEFT JOIN profiles p ON p.cand_profile_id = a.cand_profile_id
    LEFT JOIN requisitions r ON r.req_id = a.req_id
    UNION ALL
    SELECT 'profile_history',
           CASE WHEN h.kind NOT IN ('employment', 'education') THEN 'unknown kind'
                WHEN p.cand_profile_id IS NULL THEN 'no profile'
                WHEN h.cand_profile_id NOT IN (SELECT cand_profile_id FROM prof_cohort) THEN 'outside cohort'
                WHEN h.kind = 'education' AND p.is_static IS DISTINCT FROM FALSE THEN 'static profile'
                ELSE 'exported' END
    FROM profile_history h
    LEFT JOIN profiles p ON p.cand_profile_id = h.cand_profile_id
    UNION ALL
    SELECT 'requisitions',
           CASE WHEN r.req_id = 1 THEN 'placeholder'
                WHEN r.req_id NOT IN (SELECT req_id FROM req_cohort) THEN 'outside cohort'
                WHEN s.user_id IS NULL THEN 'no creator'
                WHEN w.value_id IS NULL OR l.value_id IS NULL OR t.value_id IS NULL THEN 'no label'
                ELSE 'exported' END
    FROM requisitions r
    LEFT JOIN staff_users s ON s.user_id = r.created_by_user_id
    LEFT JOIN label w ON w.list_name = 'Workflow' AND w.value_id = r.workflow_id
    LEFT JOIN label l ON l.list_name = 'Location' AND l.value_id = r.location_id
    LEFT JOIN label t ON t.list_name = 'ReqStatus' AND t.value_id = r.req_status_id
    UNION ALL
    SELECT 'messages',
           CASE WHEN m.organization_id <> 1 THEN 'other tenant'
                WHEN m.message_id NOT IN (SELECT message_id FROM pairs) THEN 'no application'
                WHEN m.message_id NOT IN (SELECT q.message_id FROM pairs q JOIN prof_cohort pc ON pc.cand_profile_id = q.cand_profile_id)
                    THEN 'outside cohort'
                ELSE 'exported' END
    FROM messages m
)
SELECT source, outcome, count(*) AS source_rows FROM traced GROUP BY source, outcome
