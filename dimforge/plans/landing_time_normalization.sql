-- Local wall-clock times of every landing record (fixed offsets, no daylight saving).
SELECT DISTINCT ON (_airbyte_ab_id) 'client' AS entity, _airbyte_ab_id,
    (createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS created_local,
    (lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 2 HOUR AS modified_local,
    CAST(NULL AS TIMESTAMP) AS deleted_local
FROM client_landing
UNION ALL
SELECT DISTINCT ON (_airbyte_ab_id) 'employee', _airbyte_ab_id,
    (createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR,
    (lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR,
    (deletedtime::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR
FROM employee_landing
