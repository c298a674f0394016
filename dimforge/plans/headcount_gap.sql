-- Declared head count of each current client row against current stored employees.
WITH counted AS (
    SELECT clientid, count(DISTINCT employeeid) AS n FROM employee_dimension
    WHERE currentflag AND clientid IS NOT NULL GROUP BY clientid
)
SELECT c.clientid, c.id AS client_row_id, c.numofemployees AS declared,
       coalesce(k.n, 0) AS counted, CAST(c.numofemployees - coalesce(k.n, 0) AS DOUBLE) AS gap
FROM client_dimension c LEFT JOIN counted k ON k.clientid = c.clientid
WHERE c.currentflag AND c.clientid IS NOT NULL
