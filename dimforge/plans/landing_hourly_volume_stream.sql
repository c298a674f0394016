-- Records and distinct keys per landing table and UTC emission hour, leaving out records
-- visible more than 7 days after emission.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) 'client' AS entity, clientid AS k, _airbyte_emitted_at AS e, _airbyte_normalized_at AS v FROM client_landing
    UNION ALL
    SELECT DISTINCT ON (_airbyte_ab_id) 'employee', clientemployeeid, _airbyte_emitted_at, _airbyte_normalized_at FROM employee_landing
)
SELECT entity, date_trunc('hour', e) AS window_start, count(*) AS records, count(DISTINCT k) AS distinct_keys
FROM r WHERE e IS NOT NULL AND v <= e + INTERVAL 7 DAY GROUP BY ALL
