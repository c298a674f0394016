-- Latest record per business key of each landing table, with its record count.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) 'client' AS entity, clientid AS business_key, _airbyte_ab_id,
           _airbyte_emitted_at, _airbyte_normalized_at FROM client_landing
    UNION ALL
    SELECT DISTINCT ON (_airbyte_ab_id) 'employee', clientemployeeid, _airbyte_ab_id,
           _airbyte_emitted_at, _airbyte_normalized_at FROM employee_landing
)
SELECT entity, business_key, _airbyte_ab_id, _airbyte_emitted_at,
       count(*) OVER (PARTITION BY entity, business_key) AS records
FROM r WHERE business_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, business_key
    ORDER BY _airbyte_emitted_at DESC NULLS LAST, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
