-- Each candidate's primary phone entry with the highest phone id.
WITH entries AS (
    SELECT cand_id, p.phone_id AS phone_id, p.phone AS phone,
           row_number() OVER (PARTITION BY cand_id ORDER BY p.phone_id DESC NULLS LAST) AS rn
    FROM (SELECT cand_id, unnest(phones) AS p FROM candidates) x
    WHERE p.is_primary
)
SELECT c.cand_id, e.phone_id, e.phone
FROM candidates c LEFT JOIN entries e ON e.cand_id = c.cand_id AND e.rn = 1
