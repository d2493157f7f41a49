-- Mail history of the tenant per candidate and cohort profile, line breaks removed.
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
