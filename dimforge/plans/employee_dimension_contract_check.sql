-- employee_dimension against its 19-column contract: each contract column present with its
-- type, extra columns, NULL ids and ids repeated.
WITH contract(column_name, data_type) AS (
    VALUES
        ('id', 'VARCHAR'),
        ('advancerequestrequiresapproval', 'BOOLEAN'),
        ('clientid', 'VARCHAR'),
        ('currentflag', 'BOOLEAN'),
        ('employee_createdat_local', 'TIMESTAMP'),
        ('employee_deletedat_local', 'TIMESTAMP'),
        ('employeeid', 'VARCHAR'),
        ('employee_modifiedat_local', 'TIMESTAMP'),
        ('utc', 'INTEGER'),
        ('employee_mobile', 'VARCHAR'),
        ('employee_salarytype', 'VARCHAR'),
        ('employee_status', 'VARCHAR'),
        ('expdate', 'TIMESTAMP WITH TIME ZONE'),
        ('hash_column', 'VARCHAR'),
        ('iseligibleforadvancerequest', 'BOOLEAN'),
        ('iseligibleforclaimrequest', 'BOOLEAN'),
        ('loaddate', 'TIMESTAMP'),
        ('operation', 'VARCHAR'),
        ('tookfirstsalary', 'BOOLEAN')
), actual AS (
    SELECT lower(column_name) AS column_name, data_type FROM information_schema.columns
    WHERE table_name = 'employee_dimension'
)
SELECT 'type' AS "check", c.column_name, CASE WHEN a.data_type = c.data_type THEN 0 ELSE 1 END AS violations
FROM contract c LEFT JOIN actual a ON a.column_name = c.column_name
UNION ALL
SELECT 'extra', a.column_name, 1 FROM actual a WHERE a.column_name NOT IN (SELECT column_name FROM contract)
UNION ALL
SELECT 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM employee_dimension
UNION ALL
SELECT 'unique', 'id', count(*) FROM (SELECT id FROM employee_dimension WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
