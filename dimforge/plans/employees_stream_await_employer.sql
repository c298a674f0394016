-- Each employee record with its employer if that landed within 30 days, and when it was released.
WITH employers AS (
    SELECT clientid, min(_airbyte_normalized_at) AS seen FROM client_landing WHERE clientid IS NOT NULL GROUP BY clientid
), sent AS (
    SELECT DISTINCT _airbyte_ab_id, clientemployeeid, clientid AS sent_clientid, _airbyte_normalized_at AS arrived FROM employee_landing
), found AS (
    SELECT s.*, e.clientid, e.seen FROM sent s LEFT JOIN employers e ON e.clientid = s.sent_clientid AND e.seen <= s.arrived + INTERVAL 30 DAY
)
SELECT _airbyte_ab_id, clientemployeeid, sent_clientid, clientid,
    CASE WHEN clientid IS NULL THEN 'orphan' ELSE 'resolved' END AS outcome,
    CASE WHEN clientid IS NULL THEN arrived + INTERVAL 30 DAY ELSE greatest(arrived, seen) END AS released_at
FROM found
