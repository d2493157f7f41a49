-- Tenant messages resolved to the applications of their recipients to the requisitions they name.
WITH rc AS (
    SELECT message_id, unnest(candidate_ids) AS cand_id FROM messages WHERE organization_id = 1
),
rq AS (
    SELECT message_id, unnest(req_ids) AS req_id FROM messages WHERE organization_id = 1
)
SELECT DISTINCT rc.message_id, rc.cand_id, a.cand_profile_id, rq.req_id
FROM rc
JOIN rq ON rq.message_id = rc.message_id
JOIN applications a ON a.req_id = rq.req_id
JOIN profiles p ON p.cand_profile_id = a.cand_profile_id AND p.cand_id = rc.cand_id
WHERE rc.cand_id IS NOT NULL AND rc.cand_id <> 0 AND rq.req_id IS NOT NULL AND rq.req_id <> 0
