-- Recruiting dates in the legacy default date-time text.
SELECT req_id,
       strftime(recruit_start_date, '%b') || ' ' || lpad(CAST(day(recruit_start_date) AS VARCHAR), 2, ' ') || ' ' || strftime(recruit_start_date, '%Y') || ' ' || lpad(CAST(CASE WHEN hour(recruit_start_date) % 12 = 0 THEN 12 ELSE hour(recruit_start_date) % 12 END AS VARCHAR), 2, ' ') || ':' || strftime(recruit_start_date, '%M') || CASE WHEN hour(recruit_start_date) < 12 THEN 'AM' ELSE 'PM' END AS recruit_start_text,
       strftime(recruit_end_date, '%b') || ' ' || lpad(CAST(day(recruit_end_date) AS VARCHAR), 2, ' ') || ' ' || strftime(recruit_end_date, '%Y') || ' ' || lpad(CAST(CASE WHEN hour(recruit_end_date) % 12 = 0 THEN 12 ELSE hour(recruit_end_date) % 12 END AS VARCHAR), 2, ' ') || ':' || strftime(recruit_end_date, '%M') || CASE WHEN hour(recruit_end_date) < 12 THEN 'AM' ELSE 'PM' END AS recruit_end_text
FROM requisitions
