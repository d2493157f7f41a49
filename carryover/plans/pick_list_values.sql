-- Locale 1 values of every pick list some field uses.
SELECT DISTINCT l.list_name, l.value_id, l.code, l.display_text, l.is_active
FROM lookups l
WHERE l.locale_id = 1 AND l.list_name IN (SELECT pick_list FROM field_defs WHERE pick_list IS NOT NULL)
