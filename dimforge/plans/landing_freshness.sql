-- Records, missing emission times and arrival delay per landing table and day.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) 'client' AS entity, _airbyte_emitted_at AS e, _airbyte_normalized_at AS v FROM client_landing
    UNION ALL
    SELECT DISTINCT ON (_airbyte_ab_id) 'employee', _airbyte_emitted_at, _airbyte_normalized_at FROM employee_landing
)
SELECT entity, CAST(v AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE e IS NULL) AS null_emitted, max(e) AS last_emitted,
       max((epoch_us(v) - epoch_us(e)) // 1000000) AS max_delay_seconds,
       count(*) FILTER (WHERE epoch_us(v) - epoch_us(e) > 3600000000) AS delayed_over_hour
FROM r GROUP BY ALL
