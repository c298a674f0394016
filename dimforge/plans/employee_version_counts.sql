-- Stored versions per employee with distinct mobiles and employers.
SELECT employeeid, count(*) AS versions, count(*) FILTER (WHERE currentflag) AS current,
       count(DISTINCT employee_mobile) AS mobiles, count(DISTINCT clientid) AS employers,
       max(loaddate) AS last_loaded
FROM employee_dimension WHERE employeeid IS NOT NULL GROUP BY employeeid
