-- Rule breaks per dimension; every rule listed, zero included.
SELECT 'client' AS dimension, 'many_current' AS rule, count(*) AS count FROM (
    SELECT clientid FROM client_dimension WHERE clientid IS NOT NULL GROUP BY clientid HAVING count(*) FILTER (WHERE currentflag) > 1)
UNION ALL SELECT 'client', 'no_current', count(*) FROM (
    SELECT clientid FROM client_dimension WHERE clientid IS NOT NULL GROUP BY clientid HAVING count(*) FILTER (WHERE currentflag = false) = count(*))
UNION ALL SELECT 'client', 'flag_expdate', count(*) FILTER (WHERE (currentflag AND expdate IS NOT NULL) OR (NOT currentflag AND expdate IS NULL)) FROM client_dimension
UNION ALL SELECT 'client', 'operation_flag', count(*) FILTER (WHERE (operation = 'exp') <> (currentflag = false)) FROM client_dimension
UNION ALL SELECT 'client', 'null_key', count(*) FILTER (WHERE clientid IS NULL) FROM client_dimension
UNION ALL SELECT 'client', 'repeated_hash', count(*) FROM (SELECT hash_column FROM client_dimension GROUP BY hash_column HAVING count(*) > 1)
UNION ALL
SELECT 'employee' AS dimension, 'many_current' AS rule, count(*) AS count FROM (
    SELECT employeeid FROM employee_dimension WHERE employeeid IS NOT NULL GROUP BY employeeid HAVING count(*) FILTER (WHERE currentflag) > 1)
UNION ALL SELECT 'employee', 'no_current', count(*) FROM (
    SELECT employeeid FROM employee_dimension WHERE employeeid IS NOT NULL GROUP BY employeeid HAVING count(*) FILTER (WHERE currentflag = false) = count(*))
UNION ALL SELECT 'employee', 'flag_expdate', count(*) FILTER (WHERE (currentflag AND expdate IS NOT NULL) OR (NOT currentflag AND expdate IS NULL)) FROM employee_dimension
UNION ALL SELECT 'employee', 'operation_flag', count(*) FILTER (WHERE (operation = 'exp') <> (currentflag = false)) FROM employee_dimension
UNION ALL SELECT 'employee', 'null_key', count(*) FILTER (WHERE employeeid IS NULL) FROM employee_dimension
UNION ALL SELECT 'employee', 'repeated_hash', count(*) FROM (SELECT hash_column FROM employee_dimension GROUP BY hash_column HAVING count(*) > 1)
