-- Employee records a load cannot use, with the sorted reasons.
WITH r AS (SELECT DISTINCT ON (_airbyte_ab_id) * FROM employee_landing),
q AS (
    SELECT _airbyte_ab_id, clientemployeeid, list_sort(list_filter([
        CASE WHEN clientemployeeid IS NULL OR trim(clientemployeeid) = '' THEN 'null_key' END,
        CASE WHEN _airbyte_emitted_at IS NULL THEN 'null_emitted' END,
        CASE WHEN (createdat IS NOT NULL AND NOT coalesce(regexp_matches(createdat, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') AND try_cast(createdat AS TIMESTAMPTZ) IS NOT NULL, false)) OR (lastmodifiedat IS NOT NULL AND NOT coalesce(regexp_matches(lastmodifiedat, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') AND try_cast(lastmodifiedat AS TIMESTAMPTZ) IS NOT NULL, false)) OR (deletedtime IS NOT NULL AND NOT coalesce(regexp_matches(deletedtime, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') AND try_cast(deletedtime AS TIMESTAMPTZ) IS NOT NULL, false)) THEN 'bad_time' END,
        CASE WHEN salary_aibyte_transform IS NOT NULL
              AND NOT regexp_full_match(trim(salary_aibyte_transform), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'bad_salary' END
    ], lambda x: x IS NOT NULL)) AS reasons FROM r
)
SELECT * FROM q WHERE len(reasons) > 0
