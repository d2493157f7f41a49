-- Profiles rendered as export text: digits, US timestamps, True/False, strings as they are, null as ''.
SELECT coalesce(CAST(cand_profile_id AS VARCHAR), '') AS cand_profile_id,
       coalesce(CAST(cand_id AS VARCHAR), '') AS cand_id,
       coalesce(strftime(created_on, '%Y-%m-%d %I:%M:%S %p'), '') AS created_on,
       coalesce(source_avenue_value, '') AS source_avenue_value,
       coalesce(CAST(source_referring_type_id AS VARCHAR), '') AS source_referring_type_id,
       coalesce(CAST(resume_id AS VARCHAR), '') AS resume_id,
       coalesce(CAST(resume_attachment_id AS VARCHAR), '') AS resume_attachment_id,
       CASE WHEN is_static THEN 'True' WHEN NOT is_static THEN 'False' ELSE '' END AS is_static,
       coalesce(cf_notice_period, '') AS cf_notice_period
FROM profiles
