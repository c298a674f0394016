-- Each employee record with a readable salary as a disbursement, with the least id among the
-- employee versions and among the employer versions in effect when it was paid.
WITH versions AS (
    SELECT 'client' AS entity, id, clientid AS key, expdate - INTERVAL 3 HOUR AS valid_to, client_createdat_local AS created FROM client_dimension
    UNION ALL
    SELECT 'employee', id, employeeid, expdate - INTERVAL 3 HOUR, employee_createdat_local FROM employee_dimension
), periods AS (
    SELECT *, coalesce(
        max(valid_to) OVER (PARTITION BY entity, key ORDER BY coalesce(epoch_us(valid_to), 4611686018427387904)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        (created - INTERVAL 3 HOUR) AT TIME ZONE 'UTC') AS valid_from
    FROM versions WHERE key IS NOT NULL
), paid AS (
    SELECT DISTINCT _airbyte_ab_id AS disbursement_id, _airbyte_emitted_at AS paid_at, salary_aibyte_transform::DECIMAL(18, 2) AS amount,
        clientemployeeid AS employeeid, clientid
    FROM employee_landing
    WHERE _airbyte_emitted_at IS NOT NULL AND regexp_full_match(salary_aibyte_transform, '[0-9]{1,16}(\.[0-9]{1,2})?')
), found AS (
    SELECT disbursement_id, entity, min(id) AS version
    FROM paid JOIN periods ON key = CASE entity WHEN 'client' THEN clientid ELSE employeeid END
        AND (valid_from IS NULL OR valid_from <= paid_at) AND (valid_to IS NULL OR paid_at < valid_to)
    GROUP BY ALL
)
SELECT paid.*, e.version AS employee_version_id, c.version AS client_version_id
FROM paid
LEFT JOIN found e ON e.disbursement_id = paid.disbursement_id AND e.entity = 'employee'
LEFT JOIN found c ON c.disbursement_id = paid.disbursement_id AND c.entity = 'client'
