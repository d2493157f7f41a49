-- Workflow and folder label pairs of applications that the workflow sheet cannot translate.
WITH t AS (
WITH lab AS (SELECT DISTINCT list_name, value_id, display_text FROM lookups WHERE locale_id = 1),
pipes AS (
    SELECT lower(rtrim(key1)) AS k1, arg_min(value1, ordinal) AS pipeline
    FROM sheet_rows WHERE sheet = 'Workflow Mapping' AND key1 IS NOT NULL GROUP BY 1
),
stages AS (
    SELECT lower(rtrim(key1)) AS k1, lower(rtrim(key2)) AS k2, arg_min(value2, ordinal) AS stage
    FROM sheet_rows WHERE sheet = 'Workflow Mapping' AND key1 IS NOT NULL AND key2 IS NOT NULL GROUP BY 1, 2
),
base AS (
    SELECT a.cand_profile_id, a.req_id, a.folder_id, w.display_text AS workflow_label, f.display_text AS folder_label
    FROM applications a
    JOIN requisitions r ON r.req_id = a.req_id
    LEFT JOIN lab w ON w.list_name = 'Workflow' AND w.value_id = r.workflow_id
    LEFT JOIN lab f ON f.list_name = 'Folder' AND f.value_id = a.folder_id
)
SELECT b.cand_profile_id, b.req_id, b.folder_id, b.workflow_label, b.folder_label, p.pipeline, s.stage
FROM base b
LEFT JOIN pipes p ON p.k1 = lower(rtrim(b.workflow_label))
LEFT JOIN stages s ON s.k1 = lower(rtrim(b.workflow_label)) AND s.k2 = lower(rtrim(b.folder_label))
)
SELECT workflow_label, folder_label, CASE WHEN pipeline IS NULL THEN 'pipeline' ELSE 'stage' END AS missing,
       count(*) AS applications
FROM t WHERE pipeline IS NULL OR stage IS NULL
GROUP BY 1, 2, 3
