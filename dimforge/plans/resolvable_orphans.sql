-- Current employee versions stored without an employer whose latest landing record
-- names an employer that has landed since.
WITH orphans AS (
    SELECT id, employeeid FROM employee_dimension WHERE currentflag AND clientid IS NULL
), latest AS (
    SELECT clientemployeeid, clientid FROM employee_landing
    WHERE clientemployeeid IN (SELECT employeeid FROM orphans)
    QUALIFY row_number() OVER (PARTITION BY clientemployeeid
        ORDER BY _airbyte_emitted_at DESC NULLS LAST, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
), firsts AS (
    SELECT clientid, min(_airbyte_normalized_at) AS client_first_visible FROM client_landing
    WHERE clientid IS NOT NULL GROUP BY clientid
)
SELECT o.id, o.employeeid, l.clientid AS sent_clientid, f.client_first_visible
FROM orphans o JOIN latest l ON l.clientemployeeid = o.employeeid JOIN firsts f ON f.clientid = l.clientid
