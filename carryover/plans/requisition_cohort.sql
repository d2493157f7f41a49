-- Requisitions other than 1 with status 1, 2, 4 or 9, or a status change after 2020-08-31.
WITH changed AS (
    SELECT l.req_id
    FROM requisition_log l
    WHERE l.log_entry_type_id = 1 AND l.created_on IS NOT NULL
    GROUP BY l.req_id
    HAVING max(l.created_on) > TIMESTAMP '2020-08-31 00:00:00'
)
SELECT r.req_id
FROM requisitions r
WHERE r.req_id <> 1
  AND (r.req_status_id IN (1, 2, 4, 9) OR r.req_id IN (SELECT req_id FROM changed))
