-- Child rows whose non-null reference matches no parent key, per relation.
SELECT 'profiles.cand_id -> candidates.cand_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.cand_id) AS orphan_keys
FROM profiles x WHERE x.cand_id IS NOT NULL AND x.cand_id NOT IN (SELECT cand_id FROM candidates WHERE cand_id IS NOT NULL)
UNION ALL
SELECT 'profile_history.cand_profile_id -> profiles.cand_profile_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.cand_profile_id) AS orphan_keys
FROM profile_history x WHERE x.cand_profile_id IS NOT NULL AND x.cand_profile_id NOT IN (SELECT cand_profile_id FROM profiles WHERE cand_profile_id IS NOT NULL)
UNION ALL
SELECT 'applications.cand_profile_id -> profiles.cand_profile_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.cand_profile_id) AS orphan_keys
FROM applications x WHERE x.cand_profile_id IS NOT NULL AND x.cand_profile_id NOT IN (SELECT cand_profile_id FROM profiles WHERE cand_profile_id IS NOT NULL)
UNION ALL
SELECT 'applications.req_id -> requisitions.req_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.req_id) AS orphan_keys
FROM applications x WHERE x.req_id IS NOT NULL AND x.req_id NOT IN (SELECT req_id FROM requisitions WHERE req_id IS NOT NULL)
UNION ALL
SELECT 'requisition_log.req_id -> requisitions.req_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.req_id) AS orphan_keys
FROM requisition_log x WHERE x.req_id IS NOT NULL AND x.req_id NOT IN (SELECT req_id FROM requisitions WHERE req_id IS NOT NULL)
UNION ALL
SELECT 'attachments.cand_id -> candidates.cand_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.cand_id) AS orphan_keys
FROM attachments x WHERE x.cand_id IS NOT NULL AND x.cand_id NOT IN (SELECT cand_id FROM candidates WHERE cand_id IS NOT NULL)
UNION ALL
SELECT 'profiles.resume_attachment_id -> attachments.cand_attachment_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.resume_attachment_id) AS orphan_keys
FROM profiles x WHERE x.resume_attachment_id IS NOT NULL AND x.resume_attachment_id NOT IN (SELECT cand_attachment_id FROM attachments WHERE cand_attachment_id IS NOT NULL)
UNION ALL
SELECT 'requisitions.created_by_user_id -> staff_users.user_id' AS relation, count(*) AS orphan_rows, count(DISTINCT x.created_by_user_id) AS orphan_keys
FROM requisitions x WHERE x.created_by_user_id IS NOT NULL AND x.created_by_user_id NOT IN (SELECT user_id FROM staff_users WHERE user_id IS NOT NULL)
