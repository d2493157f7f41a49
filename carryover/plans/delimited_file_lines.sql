-- The employment file in the pipe-delimited dialect: the header line, then one line per row.
WITH changed AS (
    SELECT l.req_id FROM requisition_log l
    WHERE l.log_entry_type_id = 1 AND l.created_on IS NOT NULL
    GROUP BY l.req_id
    HAVING max(l.created_on) > TIMESTAMP '2020-08-31 00:00:00'
),
req_cohort AS (
    SELECT r.req_id FROM requisitions r
    WHERE r.req_id <> 1
      AND (r.req_status_id IN (1, 2, 4, 9) OR r.req_id IN (SELECT req_id FROM changed))
),
prof_cohort AS (
    SELECT p.cand_profile_id, p.cand_id FROM profiles p
    WHERE p.cand_id IN (SELECT cand_id FROM candidates)
      AND p.cand_profile_id IN (
          SELECT a.cand_profile_id FROM applications a WHERE a.req_id IN (SELECT req_id FROM req_cohort))
),
emp AS (
SELECT c.cand_id AS candid, h.cand_profile_id AS candprofileid, rtrim(h.organization) AS companyName,
       strftime(h.start_date, '%Y-%m-%d %I:%M:%S %p') AS employmentStartDate, strftime(h.end_date, '%Y-%m-%d %I:%M:%S %p') AS employmentEndDate
FROM profile_history h JOIN prof_cohort c ON c.cand_profile_id = h.cand_profile_id
WHERE h.kind = 'employment'
)
SELECT true AS is_header, '"candid"|"candprofileid"|"companyName"|"employmentStartDate"|"employmentEndDate"' AS line
UNION ALL
SELECT false AS is_header, CASE WHEN CAST(candid AS VARCHAR) IS NULL OR CAST(candid AS VARCHAR) = '' THEN '' ELSE '"' || replace(replace(CAST(candid AS VARCHAR), '\', '\\'), '"', '\"') || '"' END || '|' || CASE WHEN CAST(candprofileid AS VARCHAR) IS NULL OR CAST(candprofileid AS VARCHAR) = '' THEN '' ELSE '"' || replace(replace(CAST(candprofileid AS VARCHAR), '\', '\\'), '"', '\"') || '"' END || '|' || CASE WHEN companyName IS NULL OR companyName = '' THEN '' ELSE '"' || replace(replace(companyName, '\', '\\'), '"', '\"') || '"' END || '|' || CASE WHEN employmentStartDate IS NULL OR employmentStartDate = '' THEN '' ELSE '"' || replace(replace(employmentStartDate, '\', '\\'), '"', '\"') || '"' END || '|' || CASE WHEN employmentEndDate IS NULL OR employmentEndDate = '' THEN '' ELSE '"' || replace(replace(employmentEndDate, '\', '\\'), '"', '\"') || '"' END AS line
FROM emp
