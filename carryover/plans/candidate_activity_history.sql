-- Every event of each migrated candidate, numbered in order of time.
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
cohort AS (
    SELECT p.* FROM profiles p
    WHERE p.cand_id IN (SELECT cand_id FROM candidates)
      AND p.cand_profile_id IN (
          SELECT a.cand_profile_id FROM applications a WHERE a.req_id IN (SELECT req_id FROM req_cohort))
),
happened AS (
    SELECT cand_id, created_on AS happened_on, 'profile' AS kind, cand_profile_id AS source_id, cand_profile_id, source_avenue_value AS detail
    FROM cohort
    UNION
    SELECT c.cand_id, a.created_on, 'stage', a.req_id, a.cand_profile_id, l.display_text
    FROM applications a
    JOIN cohort c ON c.cand_profile_id = a.cand_profile_id
    LEFT JOIN lookups l ON l.list_name = 'Folder' AND l.locale_id = 1 AND l.value_id = a.folder_id
    WHERE a.req_id <> 1 AND a.req_id IN (SELECT req_id FROM requisitions)
    UNION
    SELECT u.cand_id, m.sent_on, 'message', m.message_id, NULL, m.subject
    FROM messages m, unnest(m.candidate_ids) AS u(cand_id)
    WHERE m.organization_id = 1 AND u.cand_id IN (SELECT cand_id FROM cohort)
    UNION
    SELECT cand_id, created_on, 'file', cand_attachment_id, NULL, file_name
    FROM attachments WHERE cand_id IN (SELECT cand_id FROM cohort)
)
SELECT cand_id,
       row_number() OVER (PARTITION BY cand_id ORDER BY happened_on NULLS LAST, kind, source_id, cand_profile_id NULLS LAST, detail NULLS LAST) AS position,
       happened_on, kind, source_id, cand_profile_id, detail
FROM happened
