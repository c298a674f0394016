-- Records emitted at or before a scheduled midnight run but visible only after it.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) 'client' AS entity, _airbyte_ab_id, clientid AS business_key,
           _airbyte_emitted_at, _airbyte_normalized_at FROM client_landing
    UNION ALL
    SELECT DISTINCT ON (_airbyte_ab_id) 'employee', _airbyte_ab_id, clientemployeeid,
           _airbyte_emitted_at, _airbyte_normalized_at FROM employee_landing
), runs AS (
    SELECT *, greatest(
        CASE WHEN date_trunc('day', _airbyte_emitted_at) = _airbyte_emitted_at THEN _airbyte_emitted_at
             ELSE date_trunc('day', _airbyte_emitted_at) + INTERVAL 1 DAY END,
        TIMESTAMPTZ '2024-01-01 00:00:00+00') AS missed_run
    FROM r WHERE _airbyte_emitted_at IS NOT NULL
)
SELECT * FROM runs WHERE missed_run <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND missed_run < _airbyte_normalized_at
