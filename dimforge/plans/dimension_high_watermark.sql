-- Latest load stamp per dimension over all versions; the floor when empty.
SELECT 'client' AS dimension, coalesce(max(loaddate), TIMESTAMP '1900-01-01 00:00:00') AS watermark FROM client_dimension
UNION ALL
SELECT 'employee', coalesce(max(loaddate), TIMESTAMP '1900-01-01 00:00:00') FROM employee_dimension
