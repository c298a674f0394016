-- Employees whose latest visible record names no visible client.
WITH latest AS (
    SELECT clientemployeeid, clientid FROM employee_landing
    WHERE clientemployeeid IS NOT NULL AND _airbyte_normalized_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY clientemployeeid
        ORDER BY _airbyte_emitted_at DESC NULLS LAST, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
), firsts AS (
    SELECT clientid, min(_airbyte_normalized_at) AS first_client_seen FROM client_landing
    WHERE clientid IS NOT NULL GROUP BY clientid
)
SELECT l.clientemployeeid, l.clientid, f.first_client_seen
FROM latest l LEFT JOIN firsts f ON f.clientid = l.clientid
WHERE l.clientid IS NULL OR f.first_client_seen IS NULL OR f.first_client_seen > TIMESTAMPTZ '2024-04-01 00:00:00+00'
