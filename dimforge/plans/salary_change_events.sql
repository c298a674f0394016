-- Salary changes between consecutive records of each employee.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) *,
        CASE WHEN regexp_full_match(trim(salary_aibyte_transform), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(trim(salary_aibyte_transform) AS DOUBLE) END AS salary
    FROM employee_landing WHERE clientemployeeid IS NOT NULL AND _airbyte_emitted_at IS NOT NULL
), p AS (
    SELECT clientemployeeid, lag(salary) OVER w AS old_salary, salary AS new_salary, _airbyte_emitted_at AS changed_at
    FROM r WINDOW w AS (PARTITION BY clientemployeeid ORDER BY _airbyte_emitted_at, _airbyte_normalized_at, _airbyte_ab_id)
)
SELECT clientemployeeid, old_salary, new_salary,
       CASE WHEN old_salary <> 0 THEN new_salary / old_salary END AS ratio, changed_at
FROM p WHERE old_salary IS NOT NULL AND new_salary IS NOT NULL AND old_salary <> new_salary
