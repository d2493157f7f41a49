-- Candidate and profile fields the workbook selects, in column order.
WITH cols AS (
    SELECT DISTINCT lower(table_name) AS t, lower(column_name) AS c
    FROM information_schema.columns WHERE lower(table_name) IN ('candidates', 'profiles')
),
lines AS (
    SELECT 1 AS pass, s.* FROM sheet_rows s WHERE s.sheet = 'Cand - Custom to Custom' AND lower(rtrim(s.include)) = 'yes'
    UNION ALL
    SELECT 2 AS pass, s.* FROM sheet_rows s WHERE s.sheet = 'Cand - Core to Custom' AND lower(rtrim(s.include)) = 'yes'
),
chosen AS (
    SELECT DISTINCT l.pass, f.field_def_id, f.code, trim(f.label) AS label, f.table_name, f.field_name, f.data_type
    FROM lines l
    JOIN field_defs f ON lower(rtrim(f.table_name)) = lower(rtrim(l.value1)) AND lower(rtrim(f.field_name)) = lower(rtrim(l.key2))
    JOIN cols k ON k.t = lower(rtrim(f.table_name)) AND k.c = lower(rtrim(f.field_name))
    WHERE f.label IS NOT NULL AND f.data_type IS NOT NULL AND (l.pass = 1 OR f.data_area IN ('CAND_CORE', 'CP_CORE'))
)
SELECT CAST(row_number() OVER (ORDER BY pass, code NULLS FIRST, field_def_id) AS INTEGER) AS position,
       pass, field_def_id, code, label, table_name, field_name, data_type
FROM chosen
