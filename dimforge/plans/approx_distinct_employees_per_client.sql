-- Distinct employees and records sent per employer as sent (NULL its own group).
SELECT clientid, count(DISTINCT clientemployeeid) AS approx_employees, count(DISTINCT _airbyte_ab_id) AS records
FROM employee_landing GROUP BY clientid
