-- Each attachment mapped to the highest id of the same candidate's copies with the same hash.
WITH canon AS (
    SELECT a.cand_attachment_id, a.cand_id, a.content_hash, a.file_name, a.attachment_type_id, a.created_on,
           CASE WHEN a.content_hash IS NULL THEN a.cand_attachment_id
                ELSE max(a.cand_attachment_id) OVER (PARTITION BY a.cand_id, a.content_hash) END AS canonical_id
    FROM attachments a
)
SELECT cand_attachment_id, cand_id, content_hash, canonical_id, canonical_id <> cand_attachment_id AS is_copy
FROM canon
