-- Employer changes between consecutive records of each employee.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) * FROM employee_landing
    WHERE clientemployeeid IS NOT NULL AND _airbyte_emitted_at IS NOT NULL
), p AS (
    SELECT clientemployeeid,
           lag(clientid) OVER w AS from_clientid, clientid AS to_clientid, _airbyte_emitted_at AS moved_at,
           row_number() OVER w AS rn
    FROM r WINDOW w AS (PARTITION BY clientemployeeid ORDER BY _airbyte_emitted_at, _airbyte_normalized_at, _airbyte_ab_id)
)
SELECT clientemployeeid, from_clientid, to_clientid, moved_at FROM p
WHERE rn > 1 AND from_clientid IS DISTINCT FROM to_clientid
