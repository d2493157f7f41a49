-- Profiles paired with the same candidate's attachments uploaded within five minutes, inclusive.
SELECT p.cand_id, p.cand_profile_id, a.cand_attachment_id,
       CAST(date_diff('microsecond', p.created_on, a.created_on) AS DOUBLE) / 1000000.0 AS offset_seconds
FROM profiles p JOIN attachments a ON a.cand_id = p.cand_id
WHERE a.created_on >= p.created_on - INTERVAL 5 MINUTE AND a.created_on <= p.created_on + INTERVAL 5 MINUTE
