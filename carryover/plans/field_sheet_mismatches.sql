-- Included field-selection lines that select nothing, with the first reason.
WITH cols AS (
    SELECT DISTINCT lower(table_name) AS t, lower(column_name) AS c
    FROM information_schema.columns WHERE lower(table_name) IN ('candidates', 'profiles', 'requisitions')
),
lines AS (
    SELECT s.*, 'cand' AS entity, 1 AS pass FROM sheet_rows s WHERE s.sheet = 'Cand - Custom to Custom' AND lower(rtrim(s.include)) = 'yes'
    UNION ALL
    SELECT s.*, 'cand' AS entity, 2 AS pass FROM sheet_rows s WHERE s.sheet = 'Cand - Core to Custom' AND lower(rtrim(s.include)) = 'yes'
    UNION ALL
    SELECT s.*, 'req' AS entity, 1 AS pass FROM sheet_rows s WHERE s.sheet = 'Req - Custom to Custom' AND lower(rtrim(s.include)) = 'yes'
    UNION ALL
    SELECT s.*, 'req' AS entity, 2 AS pass FROM sheet_rows s WHERE s.sheet = 'Req - Core to Custom' AND lower(rtrim(s.include)) = 'yes'
),
ranked AS (
    SELECT l.sheet, l.ordinal, l.key1, l.key2, l.value1,
           CASE WHEN f.field_def_id IS NULL THEN 1
                WHEN NOT EXISTS (
                    SELECT 1 FROM cols k
                    WHERE k.t = lower(rtrim(f.table_name)) AND k.c = lower(rtrim(f.field_name))
                      AND ((l.entity = 'cand' AND k.t IN ('candidates', 'profiles')) OR (l.entity = 'req' AND k.t = 'requisitions'))) THEN 2
                WHEN f.label IS NULL THEN 3
                WHEN f.data_type IS NULL THEN 4
                WHEN l.pass = 2 AND NOT coalesce(
                    (l.entity = 'cand' AND f.data_area IN ('CAND_CORE', 'CP_CORE')) OR (l.entity = 'req' AND f.data_area = 'REQ_CORE'),
                    false) THEN 5
                ELSE 0 END AS rank
    FROM lines l
    LEFT JOIN field_defs f ON lower(rtrim(f.table_name)) = lower(rtrim(l.value1)) AND lower(rtrim(f.field_name)) = lower(rtrim(l.key2))
)
SELECT sheet, ordinal, key1, key2, value1,
       CASE min(rank) WHEN 1 THEN 'no definition' WHEN 2 THEN 'no column' WHEN 3 THEN 'no label'
                      WHEN 4 THEN 'no data type' WHEN 5 THEN 'wrong data area' END AS reason
FROM ranked
GROUP BY sheet, ordinal, key1, key2, value1
HAVING min(rank) > 0
