-- Distinct employees, records and last arrival per employer as sent.
SELECT clientid, count(DISTINCT clientemployeeid) AS employees, count(DISTINCT _airbyte_ab_id) AS records,
       max(_airbyte_normalized_at) AS last_seen
FROM employee_landing GROUP BY clientid
