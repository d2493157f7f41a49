-- Primary recruiter and manager assignments of cohort requisitions; dual-role users hide the others.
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
