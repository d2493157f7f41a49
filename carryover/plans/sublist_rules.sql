-- Sub-list rules: linked value pairs, childless parents and parentless children.
WITH sv AS (SELECT DISTINCT list_name, value_id, code, display_text, is_active, parent_list, parent_value_id
       FROM lookups WHERE locale_id = 1),
sh AS (
    SELECT c.field_def_id AS h, c.pick_list AS c_list, c.label AS c_label, p.pick_list AS p_list, p.label AS p_label
    FROM field_defs c JOIN field_defs p ON p.field_def_id = c.parent_field_def_id
    WHERE c.hierarchy_type = 2 AND c.label IS NOT NULL AND c.pick_list IS NOT NULL
      AND p.data_area = 'REQ_CORE' AND p.pick_list <> 'BackgroundCheckPackage' AND p.label IS NOT NULL
),
edges AS (
    SELECT sh.h, u.value_id AS u_id, u.code AS u_code, u.display_text AS u_label, u.is_active AS u_active,
           cv.value_id AS v_id, cv.code AS v_code, cv.display_text AS v_label, cv.is_active AS v_active,
           sh.p_label, sh.c_label
    FROM sh
    JOIN sv cv ON cv.list_name = sh.c_list
    JOIN sv u ON u.list_name = sh.p_list AND cv.parent_list = sh.p_list AND cv.parent_value_id = u.value_id
),
sublist AS (
    SELECT u_id AS ParentRMSID, u_code AS ParentRMSCode, p_label AS Parent, v_id AS ChildRMSID, v_code AS ChildRMSCode,
           c_label AS Child, u_label AS ParentValue, u_active AS ParentActive, v_label AS ChildValue,
           v_active AS ChildActive, 'Sublist' AS RelationshipType
    FROM edges
    UNION ALL
    SELECT u.value_id, u.code, sh.p_label, NULL, '', '', u.display_text, u.is_active, '', false, 'Sublist'
    FROM sh JOIN sv u ON u.list_name = sh.p_list
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.h = sh.h AND e.u_id = u.value_id)
    UNION ALL
    SELECT NULL, '', '', cv.value_id, cv.code, sh.c_label, '', false, cv.display_text, cv.is_active, 'Sublist'
    FROM sh JOIN sv cv ON cv.list_name = sh.c_list
    WHERE NOT COALESCE(cv.parent_list = sh.p_list AND cv.parent_value_id IS NOT NULL, false)
)
SELECT * FROM sublist
