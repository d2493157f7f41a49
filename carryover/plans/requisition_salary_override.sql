-- Department and salaries taken per column from the custom or the core values, as the workbook says.
WITH choice AS (
    SELECT max(CASE WHEN key2 = 'Department' THEN 1 ELSE 0 END) AS dept,
           max(CASE WHEN key2 = 'MinSalary' THEN 1 ELSE 0 END) AS minsal,
           max(CASE WHEN key2 = 'MaxSalary' THEN 1 ELSE 0 END) AS maxsal
    FROM sheet_rows
    WHERE sheet = 'Req - Core to Core' AND lower(rtrim(include)) = 'yes' AND value1 = 'Requisition Custom'
)
SELECT r.req_id,
       CASE WHEN ch.dept = 1 THEN r.department ELSE NULL END AS DEPARTMENT,
       CAST(CASE WHEN ch.minsal = 1 THEN r.cf_min_salary ELSE r.salary_low END AS DECIMAL(19, 4)) AS SalaryLow,
       CAST(CASE WHEN ch.maxsal = 1 THEN r.cf_max_salary ELSE r.salary_high END AS DECIMAL(19, 4)) AS SalaryHigh
FROM requisitions r, choice ch
