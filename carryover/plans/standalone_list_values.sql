-- Values of selected pick lists outside hierarchies, once per selecting sheet.
WITH in_h AS (
    SELECT field_def_id AS id FROM field_defs WHERE parent_field_def_id IS NOT NULL
    UNION
    SELECT parent_field_def_id FROM field_defs WHERE parent_field_def_id IS NOT NULL
),
tv AS (SELECT DISTINCT list_name, value_id, code, display_text, is_active FROM lookups WHERE locale_id = 1),
sf AS (SELECT * FROM field_defs WHERE label IS NOT NULL AND pick_list IS NOT NULL
       AND field_def_id NOT IN (SELECT id FROM in_h)),
chosen AS (
    SELECT DISTINCT s.sheet, sf.label, sf.pick_list
    FROM sheet_rows s JOIN sf ON lower(rtrim(sf.code)) = lower(rtrim(s.key1))
    WHERE s.sheet IN ('Req - Core to Custom', 'Req - Custom to Custom') AND lower(rtrim(s.include)) = 'yes'
      AND s.value2 IS NOT NULL AND lower(rtrim(s.value2)) <> 'null'
),
standalone AS (
    SELECT v.value_id AS ParentRMSID, rtrim(v.code) AS ParentRMSCode, c.label AS Parent, NULL::BIGINT AS ChildRMSID,
           '' AS ChildRMSCode, '' AS Child, v.display_text AS ParentValue, v.is_active AS ParentActive,
           '' AS ChildValue, false AS ChildActive, 'Sublist' AS RelationshipType
    FROM chosen c JOIN tv v ON v.list_name = c.pick_list
)
SELECT * FROM standalone
