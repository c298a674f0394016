-- Landing rows a run at 2024-02-01T00:00:00Z processes, repeats kept.
SELECT 'client' AS entity, _airbyte_ab_id, clientid AS business_key, _airbyte_emitted_at FROM client_landing
WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND _airbyte_emitted_at IS NOT NULL
  AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR >
      (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM client_dimension)
UNION ALL
SELECT 'employee', _airbyte_ab_id, clientemployeeid, _airbyte_emitted_at FROM employee_landing
WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND _airbyte_emitted_at IS NOT NULL
  AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR >
      (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM employee_dimension)
