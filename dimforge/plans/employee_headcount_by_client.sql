-- Current employees per employer (NULL employer its own group).
SELECT clientid, count(DISTINCT employeeid) AS employees, count(*) AS rows,
       count(*) FILTER (WHERE employee_status = 'ACTIVE') AS active,
       count(*) FILTER (WHERE employee_deletedat_local IS NOT NULL) AS deleted
FROM employee_dimension WHERE currentflag GROUP BY clientid
