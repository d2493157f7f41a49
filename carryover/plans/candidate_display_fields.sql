-- Display name and one-line address of every candidate.
WITH country AS (SELECT DISTINCT value_id, code FROM lookups WHERE list_name = 'Country' AND locale_id = 1)
SELECT c.cand_id,
       c.first_name || ' ' || coalesce(c.middle_name, '') || ' ' || c.last_name AS NAME,
       c.address1 || ' ' || c.address2 || ' ' || coalesce(c.city, '') || ' ' || coalesce(c.state_province, '') || ' '
         || coalesce(rtrim(c.postal_code), '') || ' ' || coalesce(rtrim(k.code), '') AS ADDRESS1
FROM candidates c LEFT JOIN country k ON k.value_id = c.country_id
