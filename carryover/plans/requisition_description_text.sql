-- Descriptions with tags, then entity-like spans, deleted (neither crosses a line feed).
SELECT req_id, regexp_replace(regexp_replace(description, '<[^>\n]*>', '', 'g'), '&[^;\n]*;', '', 'g') AS description_text
FROM requisitions
