-- Client records a load cannot use, with the sorted reasons.
WITH r AS (SELECT DISTINCT ON (_airbyte_ab_id) * FROM client_landing),
q AS (
    SELECT _airbyte_ab_id, clientid, list_sort(list_filter([
        CASE WHEN clientid IS NULL OR trim(clientid) = '' THEN 'null_key' END,
        CASE WHEN _airbyte_emitted_at IS NULL THEN 'null_emitted' END,
        CASE WHEN (clientname IS NOT NULL AND NOT coalesce(json_valid(clientname) AND json_type(clientname) = 'OBJECT', false)) OR (address IS NOT NULL AND NOT coalesce(json_valid(address) AND json_type(address) = 'OBJECT', false)) THEN 'bad_json' END,
        CASE WHEN (createdat IS NOT NULL AND NOT coalesce(regexp_matches(createdat, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') AND try_cast(createdat AS TIMESTAMPTZ) IS NOT NULL, false)) OR (lastmodifiedat IS NOT NULL AND NOT coalesce(regexp_matches(lastmodifiedat, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$') AND try_cast(lastmodifiedat AS TIMESTAMPTZ) IS NOT NULL, false)) THEN 'bad_time' END
    ], lambda x: x IS NOT NULL)) AS reasons FROM r
)
SELECT * FROM q WHERE len(reasons) > 0
