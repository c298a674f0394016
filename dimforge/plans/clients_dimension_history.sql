-- Each stored client version with the runs that opened and closed it.
WITH v AS (
    SELECT id, clientid, operation, hash_column, expdate - INTERVAL 3 HOUR AS closed_run,
        CASE WHEN operation = 'insert' THEN (loaddate AT TIME ZONE 'UTC') - INTERVAL 3 HOUR END AS inserted
    FROM client_dimension
),
seen AS (
    SELECT clientid, hash_column, min(visible) AS visible FROM (
        SELECT clientid, _airbyte_normalized_at AT TIME ZONE 'UTC' AS visible,
            md5(concat_ws('::',
                coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
                coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(
                    (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
                     FROM unnest(json_keys(clientname)) AS t(k)), '{}') END, ''),
                coalesce(clienttype, ''), coalesce(clientcode, ''),
                coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
                coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
                coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column
        FROM client_landing WHERE clientid IS NOT NULL) GROUP BY ALL
),
candidates AS (
    SELECT v.*,
        (SELECT max(o.closed_run) FROM v o WHERE o.clientid = v.clientid AND o.id <> v.id AND (v.closed_run IS NULL OR o.closed_run < v.closed_run)) AS previous,
        (SELECT (CASE WHEN visible = date_trunc('day', visible) THEN visible ELSE date_trunc('day', visible) + INTERVAL 1 DAY END) AT TIME ZONE 'UTC'
         FROM seen s WHERE s.clientid = v.clientid AND s.hash_column = v.hash_column) AS landing,
        (SELECT count(*) FROM v o WHERE o.clientid = v.clientid AND o.closed_run IS NOT NULL AND (v.closed_run IS NULL OR o.closed_run < v.closed_run)) AS before,
        (SELECT count(*) FROM v o WHERE o.clientid = v.clientid) AS versions
    FROM v
),
fitting AS (
    SELECT *, CASE WHEN closed_run IS NULL OR inserted < closed_run THEN inserted END AS i,
        CASE WHEN closed_run IS NULL OR previous < closed_run THEN previous END AS p,
        CASE WHEN closed_run IS NULL OR landing < closed_run THEN landing END AS l
    FROM candidates
)
SELECT id, clientid, 1 + before AS version_no, greatest(versions, 1) AS versions, coalesce(i, p, l) AS opened_run,
    CASE WHEN i IS NOT NULL THEN 'insert' WHEN p IS NOT NULL THEN 'previous' WHEN l IS NOT NULL THEN 'landing' END AS opened_from,
    closed_run, operation, hash_column
FROM fitting
