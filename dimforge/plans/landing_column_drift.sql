-- Records, NULLs, different values and values new to a column, for each landing column and month.
WITH clients AS (
    SELECT DISTINCT ON (_airbyte_ab_id) _airbyte_ab_id AS _record, date_trunc('month', _airbyte_emitted_at)::DATE AS _month, COLUMNS('^[^_]')::VARCHAR
    FROM client_landing WHERE _airbyte_emitted_at IS NOT NULL
), employees AS (
    SELECT DISTINCT ON (_airbyte_ab_id) _airbyte_ab_id AS _record, date_trunc('month', _airbyte_emitted_at)::DATE AS _month, COLUMNS('^[^_]')::VARCHAR
    FROM employee_landing WHERE _airbyte_emitted_at IS NOT NULL
), sent AS (
    SELECT 'client' AS entity, column_name, _month AS month, value
    FROM clients UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL
    SELECT 'employee', column_name, _month, value
    FROM employees UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[^_]')))
), counted AS (
    SELECT *, count(*) AS n FROM sent GROUP BY ALL
), dated AS (
    SELECT *, value IS NOT NULL AND month = min(month) OVER (PARTITION BY entity, column_name, value) AS new FROM counted
)
SELECT entity, column_name, month, sum(n)::BIGINT AS records, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
    count(value) AS distinct_values, count(*) FILTER (new) AS new_values, coalesce(sum(n) FILTER (new), 0)::BIGINT AS new_value_records
FROM dated GROUP BY ALL
