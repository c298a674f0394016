-- Current rows of keys holding more than one current version.
WITH cur AS (
    SELECT 'client' AS dimension, clientid AS business_key, id, hash_column, loaddate
    FROM client_dimension WHERE currentflag AND clientid IS NOT NULL
    UNION ALL
    SELECT 'employee', employeeid, id, hash_column, loaddate
    FROM employee_dimension WHERE currentflag AND employeeid IS NOT NULL
)
SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY dimension, business_key) AS current_versions FROM cur
) WHERE current_versions >= 2
