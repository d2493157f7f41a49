-- Field catalog: requisition field labels with a YES/NO conditional flag, four parts concatenated.
WITH in_h AS (
    SELECT field_def_id AS id FROM field_defs WHERE parent_field_def_id IS NOT NULL
    UNION
    SELECT parent_field_def_id FROM field_defs WHERE parent_field_def_id IS NOT NULL
),
fd AS (SELECT * FROM field_defs WHERE label IS NOT NULL),
outside AS (SELECT * FROM fd WHERE field_def_id NOT IN (SELECT id FROM in_h)),
core AS (
    SELECT o.label, s.value2 FROM outside o JOIN sheet_rows s ON lower(rtrim(o.code)) = lower(rtrim(s.key1))
    WHERE s.sheet = 'Req - Core to Custom' AND lower(rtrim(s.include)) = 'yes'
),
custom AS (
    SELECT o.label, s.value2 FROM outside o JOIN sheet_rows s ON lower(rtrim(o.code)) = lower(rtrim(s.key1))
    WHERE s.sheet = 'Req - Custom to Custom' AND lower(rtrim(s.include)) = 'yes'
),
p1 AS (
    SELECT DISTINCT label AS displaytext, CASE WHEN field_def_id = 0 THEN 'NO' ELSE 'YES' END AS condField
    FROM fd
    WHERE data_area = 'REQ_CORE' AND field_def_id IN (SELECT id FROM in_h) AND data_type IS NOT NULL AND has_gui
      AND NOT starts_with(lower(label), 'background check')
),
p2 AS (SELECT DISTINCT label AS displaytext, 'YES' AS condField FROM core
       WHERE value2 IS NOT NULL AND lower(rtrim(value2)) <> 'null'),
p3 AS (SELECT DISTINCT label AS displaytext, 'NO' AS condField FROM core WHERE lower(rtrim(value2)) = 'null'),
p4 AS (SELECT DISTINCT label AS displaytext,
              CASE WHEN lower(rtrim(value2)) = 'null' THEN 'NO' ELSE 'YES' END AS condField FROM custom)
SELECT * FROM p1 UNION ALL SELECT * FROM p2 UNION ALL SELECT * FROM p3 UNION ALL SELECT * FROM p4
