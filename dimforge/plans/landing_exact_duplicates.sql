-- Records landed more than once, and whether all copies are identical.
SELECT 'client' AS entity, _airbyte_ab_id, count(*) AS copies, count(DISTINCT c) = 1 AS identical
FROM (SELECT _airbyte_ab_id, c FROM client_landing AS c) GROUP BY _airbyte_ab_id HAVING count(*) > 1
UNION ALL
SELECT 'employee', _airbyte_ab_id, count(*), count(DISTINCT e) = 1
FROM (SELECT _airbyte_ab_id, e FROM employee_landing AS e) GROUP BY _airbyte_ab_id HAVING count(*) > 1
