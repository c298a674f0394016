-- Keys whose stored versions are all expired.
SELECT 'client' AS dimension, clientid AS business_key, count(*) AS versions, max(expdate) AS last_expdate
FROM client_dimension WHERE clientid IS NOT NULL GROUP BY clientid
HAVING count(*) FILTER (WHERE currentflag) = 0
UNION ALL
SELECT 'employee', employeeid, count(*), max(expdate)
FROM employee_dimension WHERE employeeid IS NOT NULL GROUP BY employeeid
HAVING count(*) FILTER (WHERE currentflag) = 0
