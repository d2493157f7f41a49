-- Null keys, duplicate keys and missing declared columns of every input table.
WITH declared(t, c) AS (VALUES
    ('candidates', 'cand_id'),
    ('candidates', 'first_name'),
    ('candidates', 'middle_name'),
    ('candidates', 'last_name'),
    ('candidates', 'address1'),
    ('candidates', 'address2'),
    ('candidates', 'city'),
    ('candidates', 'state_province'),
    ('candidates', 'postal_code'),
    ('candidates', 'country_id'),
    ('candidates', 'primary_email'),
    ('candidates', 'gender_type_id'),
    ('candidates', 'disability_status_id'),
    ('candidates', 'veteran_status_id'),
    ('candidates', 'race_type_ids'),
    ('candidates', 'ssn'),
    ('candidates', 'cf_work_eligibility'),
    ('candidates', 'cf_available_from'),
    ('candidates', 'phones'),
    ('candidates', 'created_on'),
    ('profiles', 'cand_profile_id'),
    ('profiles', 'cand_id'),
    ('profiles', 'created_on'),
    ('profiles', 'source_avenue_value'),
    ('profiles', 'source_referring_type_id'),
    ('profiles', 'resume_id'),
    ('profiles', 'resume_attachment_id'),
    ('profiles', 'is_static'),
    ('profiles', 'cf_notice_period'),
    ('profile_history', 'cand_profile_id'),
    ('profile_history', 'kind'),
    ('profile_history', 'organization'),
    ('profile_history', 'degree'),
    ('profile_history', 'major'),
    ('profile_history', 'start_date'),
    ('profile_history', 'end_date'),
    ('profile_history', 'graduation_date'),
    ('applications', 'cand_profile_id'),
    ('applications', 'req_id'),
    ('applications', 'folder_id'),
    ('applications', 'created_on'),
    ('requisitions', 'req_id'),
    ('requisitions', 'client_req_id'),
    ('requisitions', 'title'),
    ('requisitions', 'description'),
    ('requisitions', 'created_on'),
    ('requisitions', 'modified_on'),
    ('requisitions', 'recruit_start_date'),
    ('requisitions', 'recruit_end_date'),
    ('requisitions', 'created_by_user_id'),
    ('requisitions', 'workflow_id'),
    ('requisitions', 'location_id'),
    ('requisitions', 'req_status_id'),
    ('requisitions', 'emp_duration_type_id'),
    ('requisitions', 'education_type_id'),
    ('requisitions', 'experience_type_id'),
    ('requisitions', 'position_category_id'),
    ('requisitions', 'salary_low'),
    ('requisitions', 'salary_high'),
    ('requisitions', 'department'),
    ('requisitions', 'cf_min_salary'),
    ('requisitions', 'cf_max_salary'),
    ('requisitions', 'cf_job_family_id'),
    ('requisitions', 'cf_job_function_id'),
    ('requisitions', 'essential_functions'),
    ('requisitions', 'work_environment'),
    ('requisitions', 'staff'),
    ('requisition_log', 'req_id'),
    ('requisition_log', 'log_entry_type_id'),
    ('requisition_log', 'created_on'),
    ('requisition_log', 'note'),
    ('messages', 'message_id'),
    ('messages', 'organization_id'),
    ('messages', 'subject'),
    ('messages', 'sent_on'),
    ('messages', 'body_text'),
    ('messages', 'body_html'),
    ('messages', 'candidate_ids'),
    ('messages', 'req_ids'),
    ('attachments', 'cand_attachment_id'),
    ('attachments', 'cand_id'),
    ('attachments', 'attachment_type_id'),
    ('attachments', 'file_name'),
    ('attachments', 'created_on'),
    ('attachments', 'content_hash'),
    ('staff_users', 'user_id'),
    ('staff_users', 'first_name'),
    ('staff_users', 'last_name'),
    ('staff_users', 'email'),
    ('staff_users', 'role_id'),
    ('staff_users', 'role_type_ids'),
    ('lookups', 'list_name'),
    ('lookups', 'value_id'),
    ('lookups', 'locale_id'),
    ('lookups', 'code'),
    ('lookups', 'display_text'),
    ('lookups', 'is_active'),
    ('lookups', 'parent_list'),
    ('lookups', 'parent_value_id'),
    ('lookups', 'city'),
    ('lookups', 'state_province'),
    ('lookups', 'country_code'),
    ('field_defs', 'field_def_id'),
    ('field_defs', 'code'),
    ('field_defs', 'field_name'),
    ('field_defs', 'table_name'),
    ('field_defs', 'data_area'),
    ('field_defs', 'data_type'),
    ('field_defs', 'pick_list'),
    ('field_defs', 'label'),
    ('field_defs', 'has_gui'),
    ('field_defs', 'parent_field_def_id'),
    ('field_defs', 'hierarchy_type'),
    ('field_defs', 'autopop_column'),
    ('sheet_rows', 'sheet'),
    ('sheet_rows', 'ordinal'),
    ('sheet_rows', 'key1'),
    ('sheet_rows', 'key2'),
    ('sheet_rows', 'value1'),
    ('sheet_rows', 'value2'),
    ('sheet_rows', 'include')
)
SELECT 'candidates' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE cand_id IS NULL) AS failures FROM candidates
UNION ALL
SELECT 'candidates', 'duplicate_key', count(*) FROM (SELECT cand_id FROM candidates WHERE cand_id IS NOT NULL GROUP BY cand_id HAVING count(*) > 1) d
UNION ALL
SELECT 'candidates', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'candidates')) FROM declared d WHERE d.t = 'candidates'
UNION ALL
SELECT 'profiles' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE cand_profile_id IS NULL) AS failures FROM profiles
UNION ALL
SELECT 'profiles', 'duplicate_key', count(*) FROM (SELECT cand_profile_id FROM profiles WHERE cand_profile_id IS NOT NULL GROUP BY cand_profile_id HAVING count(*) > 1) d
UNION ALL
SELECT 'profiles', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'profiles')) FROM declared d WHERE d.t = 'profiles'
UNION ALL
SELECT 'profile_history' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE cand_profile_id IS NULL) AS failures FROM profile_history
UNION ALL
SELECT 'profile_history', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'profile_history')) FROM declared d WHERE d.t = 'profile_history'
UNION ALL
SELECT 'applications' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE cand_profile_id IS NULL) AS failures FROM applications
UNION ALL
SELECT 'applications', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'applications')) FROM declared d WHERE d.t = 'applications'
UNION ALL
SELECT 'requisitions' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE req_id IS NULL) AS failures FROM requisitions
UNION ALL
SELECT 'requisitions', 'duplicate_key', count(*) FROM (SELECT req_id FROM requisitions WHERE req_id IS NOT NULL GROUP BY req_id HAVING count(*) > 1) d
UNION ALL
SELECT 'requisitions', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'requisitions')) FROM declared d WHERE d.t = 'requisitions'
UNION ALL
SELECT 'requisition_log' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE req_id IS NULL) AS failures FROM requisition_log
UNION ALL
SELECT 'requisition_log', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'requisition_log')) FROM declared d WHERE d.t = 'requisition_log'
UNION ALL
SELECT 'messages' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE message_id IS NULL) AS failures FROM messages
UNION ALL
SELECT 'messages', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'messages')) FROM declared d WHERE d.t = 'messages'
UNION ALL
SELECT 'attachments' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE cand_attachment_id IS NULL) AS failures FROM attachments
UNION ALL
SELECT 'attachments', 'duplicate_key', count(*) FROM (SELECT cand_attachment_id FROM attachments WHERE cand_attachment_id IS NOT NULL GROUP BY cand_attachment_id HAVING count(*) > 1) d
UNION ALL
SELECT 'attachments', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'attachments')) FROM declared d WHERE d.t = 'attachments'
UNION ALL
SELECT 'staff_users' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM staff_users
UNION ALL
SELECT 'staff_users', 'duplicate_key', count(*) FROM (SELECT user_id FROM staff_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1) d
UNION ALL
SELECT 'staff_users', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'staff_users')) FROM declared d WHERE d.t = 'staff_users'
UNION ALL
SELECT 'lookups' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE list_name IS NULL) AS failures FROM lookups
UNION ALL
SELECT 'lookups', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'lookups')) FROM declared d WHERE d.t = 'lookups'
UNION ALL
SELECT 'field_defs' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE field_def_id IS NULL) AS failures FROM field_defs
UNION ALL
SELECT 'field_defs', 'duplicate_key', count(*) FROM (SELECT field_def_id FROM field_defs WHERE field_def_id IS NOT NULL GROUP BY field_def_id HAVING count(*) > 1) d
UNION ALL
SELECT 'field_defs', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'field_defs')) FROM declared d WHERE d.t = 'field_defs'
UNION ALL
SELECT 'sheet_rows' AS table_name, 'null_key' AS check_name, count(*) FILTER (WHERE sheet IS NULL) AS failures FROM sheet_rows
UNION ALL
SELECT 'sheet_rows', 'missing_column', count(*) FILTER (WHERE lower(d.c) NOT IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'sheet_rows')) FROM declared d WHERE d.t = 'sheet_rows'
