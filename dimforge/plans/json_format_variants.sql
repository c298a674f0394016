-- Clients whose name JSON arrived in several texts meaning the same object.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) clientid, clientname FROM client_landing
    WHERE clientid IS NOT NULL AND clientname IS NOT NULL
)
SELECT clientid, (SELECT '{' || string_agg(to_json(x) || ':' || json_extract(clientname, '$."' || x || '"')::VARCHAR, ',' ORDER BY x) || '}'
             FROM unnest(json_keys(clientname)) AS t(x)) AS normalized_name, count(DISTINCT clientname) AS raw_forms, count(*) AS records
FROM r GROUP BY ALL HAVING count(DISTINCT clientname) > 1
