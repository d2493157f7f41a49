-- File extension and target paths of every attachment, by its own and by its canonical id.
WITH canon AS (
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
)
SELECT cand_attachment_id, cand_id, extension, own_path, canonical_path FROM paths
