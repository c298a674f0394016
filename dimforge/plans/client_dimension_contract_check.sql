-- client_dimension against its 18-column contract: each contract column present with its
-- type, extra columns, NULL ids and ids repeated.
WITH contract(column_name, data_type) AS (
    VALUES
        ('id', 'VARCHAR'),
        ('operation', 'VARCHAR'),
        ('currentflag', 'BOOLEAN'),
        ('expdate', 'TIMESTAMP WITH TIME ZONE'),
        ('clientid', 'VARCHAR'),
        ('hash_column', 'VARCHAR'),
        ('loaddate', 'TIMESTAMP'),
        ('address_city', 'VARCHAR'),
        ('address_governorate', 'VARCHAR'),
        ('client_createdat_local', 'TIMESTAMP'),
        ('client_modifiedat_local', 'TIMESTAMP'),
        ('utc', 'INTEGER'),
        ('client_status', 'VARCHAR'),
        ('clientname_en', 'VARCHAR'),
        ('clienttype', 'VARCHAR'),
        ('industrytype', 'VARCHAR'),
        ('numofemployees', 'DOUBLE'),
        ('salaryadvanceaccesslevel', 'VARCHAR')
), actual AS (
    SELECT lower(column_name) AS column_name, data_type FROM information_schema.columns
    WHERE table_name = 'client_dimension'
)
SELECT 'type' AS "check", c.column_name, CASE WHEN a.data_type = c.data_type THEN 0 ELSE 1 END AS violations
FROM contract c LEFT JOIN actual a ON a.column_name = c.column_name
UNION ALL
SELECT 'extra', a.column_name, 1 FROM actual a WHERE a.column_name NOT IN (SELECT column_name FROM contract)
UNION ALL
SELECT 'not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM client_dimension
UNION ALL
SELECT 'unique', 'id', count(*) FROM (SELECT id FROM client_dimension WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
