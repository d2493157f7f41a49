-- Attachments of migrated candidates that no manifest path names, by their own id or their canonical copy's.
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
),
manifest AS (
    SELECT filename FROM part1 UNION SELECT filename FROM part2 UNION SELECT filename FROM part3 UNION SELECT filename FROM part4
),
moved AS (
    SELECT DISTINCT split_part(filename, '.', 1) AS stem FROM manifest WHERE filename LIKE 'CandAttachments%'
)
SELECT c.cand_attachment_id, c.cand_id, c.canonical_id, c.file_name,
       CASE WHEN c.attachment_type_id IS NULL
                 OR c.attachment_type_id NOT IN (SELECT value_id FROM lookups WHERE list_name = 'AttachmentType') THEN 'unknown type'
            WHEN c.file_name IS NULL THEN 'no file name'
            WHEN c.canonical_id <> c.cand_attachment_id THEN 'copy not listed'
            ELSE 'other' END AS reason
FROM canon c
WHERE c.cand_id IN (SELECT cand_id FROM prof_cohort)
  AND 'CandAttachments\' || c.cand_id || '\' || c.cand_id || '_' || c.cand_attachment_id NOT IN (SELECT stem FROM moved)
  AND 'CandAttachments\' || c.cand_id || '\' || c.cand_id || '_' || c.canonical_id NOT IN (SELECT stem FROM moved)
