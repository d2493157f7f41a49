-- Auto-populate rules: each parent value with the configured column of its label row.
WITH av AS (SELECT DISTINCT * FROM lookups WHERE locale_id = 1),
ah AS (
    SELECT c.autopop_column, c.label AS c_label, p.pick_list AS p_list, p.label AS p_label
    FROM field_defs c JOIN field_defs p ON p.field_def_id = c.parent_field_def_id
    WHERE c.hierarchy_type = 4 AND c.label IS NOT NULL AND c.autopop_column IS NOT NULL
      AND p.label IS NOT NULL AND p.pick_list <> 'BackgroundCheckPackage'
),
autopop AS (
    SELECT v.value_id AS ParentRMSID, v.code AS ParentRMSCode, ah.p_label AS Parent, v.value_id AS ChildRMSID,
           v.code AS ChildRMSCode, ah.c_label AS Child, v.display_text AS ParentValue, v.is_active AS ParentActive,
           CASE lower(ah.autopop_column)
             WHEN 'list_name' THEN CAST(v.list_name AS VARCHAR)
             WHEN 'value_id' THEN CAST(v.value_id AS VARCHAR)
             WHEN 'locale_id' THEN CAST(v.locale_id AS VARCHAR)
             WHEN 'code' THEN CAST(v.code AS VARCHAR)
             WHEN 'display_text' THEN CAST(v.display_text AS VARCHAR)
             WHEN 'is_active' THEN CASE WHEN v.is_active THEN '1' WHEN NOT v.is_active THEN '0' END
             WHEN 'parent_list' THEN CAST(v.parent_list AS VARCHAR)
             WHEN 'parent_value_id' THEN CAST(v.parent_value_id AS VARCHAR)
             WHEN 'city' THEN CAST(v.city AS VARCHAR)
             WHEN 'state_province' THEN CAST(v.state_province AS VARCHAR)
             WHEN 'country_code' THEN CAST(v.country_code AS VARCHAR)
           END AS ChildValue,
           v.is_active AS ChildActive, 'AutoPop' AS RelationshipType
    FROM ah JOIN av v ON v.list_name = ah.p_list
)
SELECT * FROM autopop
