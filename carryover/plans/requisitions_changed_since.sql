-- Requisitions (other than 1) whose latest type-1 log entry is strictly after 2020-08-31.
SELECT r.req_id, max(l.created_on) AS last_change
FROM requisitions r
JOIN requisition_log l ON l.req_id = r.req_id
WHERE r.req_id <> 1 AND l.log_entry_type_id = 1 AND l.created_on IS NOT NULL
GROUP BY r.req_id
HAVING max(l.created_on) > TIMESTAMP '2020-08-31 00:00:00'
