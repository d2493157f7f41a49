-- Canonical attachments linked to cohort requisitions: uploaded with a cohort profile, or a résumé.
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
links AS (SELECT * FROM half1 UNION ALL SELECT * FROM half2)
SELECT cand_id, cand_attachment_id, req_id FROM links
