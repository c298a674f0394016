-- Distinct keys and records sent per landing table and UTC emission day.
SELECT 'client' AS entity, CAST(_airbyte_emitted_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT clientid) AS approx_keys, count(DISTINCT _airbyte_ab_id) AS records
FROM client_landing WHERE _airbyte_emitted_at IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'employee', CAST(_airbyte_emitted_at AT TIME ZONE 'UTC' AS DATE),
       count(DISTINCT clientemployeeid), count(DISTINCT _airbyte_ab_id)
FROM employee_landing WHERE _airbyte_emitted_at IS NOT NULL GROUP BY ALL
