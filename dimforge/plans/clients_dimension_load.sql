-- Whole client load at 2024-02-01T00:00:00Z: the three change sets, one row per
-- fingerprint (refresh, else expiry, else the new row of the latest record), merged on
-- the fingerprint into the stored dimension.
WITH r AS (
WITH s AS (
WITH wm AS (
    SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01 00:00:00') AS w FROM client_dimension
),
batch AS (
    SELECT DISTINCT ON (_airbyte_ab_id) *
    FROM client_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
      AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR > (SELECT w FROM wm)
),
kept AS (
    SELECT * FROM batch WHERE clientid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY clientid
        ORDER BY _airbyte_emitted_at DESC, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
    UNION ALL
    SELECT * FROM batch WHERE clientid IS NULL
),
rendered AS (
    SELECT *,
        (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
         FROM unnest(json_keys(clientname)) AS t(k)) AS clientname_norm
    FROM kept
)
SELECT
    md5(_airbyte_ab_id || '|' || '2024-02-01T00:00:00.000000Z') AS id,
    'insert' AS operation,
    true AS currentflag,
    CAST(NULL AS TIMESTAMPTZ) AS expdate,
    clientid,
    md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(clientname_norm, '{}') END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column,
    TIMESTAMP '2024-02-01 03:00:00' AS loaddate,
    json_extract_string(address, '$.city') AS address_city,
    json_extract_string(address, '$.governorate') AS address_governorate,
    (createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS client_createdat_local,
    (lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 2 HOUR AS client_modifiedat_local,
    3 AS utc,
    status AS client_status,
    json_extract_string(clientname, '$.en') AS clientname_en,
    clienttype,
    industrytype,
    numofemployees,
    salaryadvanceaccesslevel
FROM rendered
)
SELECT d.id AS id, 'update' AS operation, true AS currentflag, CAST(NULL AS TIMESTAMPTZ) AS expdate, s.clientid, s.hash_column, TIMESTAMP '2024-02-01 03:00:00' AS loaddate, s.address_city, s.address_governorate, s.client_createdat_local, s.client_modifiedat_local, s.utc, s.client_status, s.clientname_en, s.clienttype, s.industrytype, s.numofemployees, s.salaryadvanceaccesslevel
FROM s JOIN client_dimension d ON d.clientid = s.clientid
WHERE d.operation <> 'exp' AND d.hash_column = s.hash_column AND s.loaddate > d.loaddate
), e AS (
WITH s AS (
WITH wm AS (
    SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01 00:00:00') AS w FROM client_dimension
),
batch AS (
    SELECT DISTINCT ON (_airbyte_ab_id) *
    FROM client_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
      AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR > (SELECT w FROM wm)
),
kept AS (
    SELECT * FROM batch WHERE clientid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY clientid
        ORDER BY _airbyte_emitted_at DESC, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
    UNION ALL
    SELECT * FROM batch WHERE clientid IS NULL
),
rendered AS (
    SELECT *,
        (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
         FROM unnest(json_keys(clientname)) AS t(k)) AS clientname_norm
    FROM kept
)
SELECT
    md5(_airbyte_ab_id || '|' || '2024-02-01T00:00:00.000000Z') AS id,
    'insert' AS operation,
    true AS currentflag,
    CAST(NULL AS TIMESTAMPTZ) AS expdate,
    clientid,
    md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(clientname_norm, '{}') END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column,
    TIMESTAMP '2024-02-01 03:00:00' AS loaddate,
    json_extract_string(address, '$.city') AS address_city,
    json_extract_string(address, '$.governorate') AS address_governorate,
    (createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS client_createdat_local,
    (lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 2 HOUR AS client_modifiedat_local,
    3 AS utc,
    status AS client_status,
    json_extract_string(clientname, '$.en') AS clientname_en,
    clienttype,
    industrytype,
    numofemployees,
    salaryadvanceaccesslevel
FROM rendered
)
SELECT d.id, 'exp' AS operation, false AS currentflag, TIMESTAMPTZ '2024-02-01 03:00:00+00' AS expdate, d.clientid, d.hash_column, TIMESTAMP '2024-02-01 03:00:00' AS loaddate, d.address_city, d.address_governorate, d.client_createdat_local, d.client_modifiedat_local, d.utc, d.client_status, d.clientname_en, d.clienttype, d.industrytype, d.numofemployees, d.salaryadvanceaccesslevel
FROM s JOIN client_dimension d ON d.clientid = s.clientid
WHERE d.currentflag AND d.hash_column <> s.hash_column AND s.loaddate > d.loaddate
), n AS (
WITH s AS (
WITH wm AS (
    SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01 00:00:00') AS w FROM client_dimension
),
batch AS (
    SELECT DISTINCT ON (_airbyte_ab_id) *
    FROM client_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
      AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR > (SELECT w FROM wm)
),
kept AS (
    SELECT * FROM batch WHERE clientid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY clientid
        ORDER BY _airbyte_emitted_at DESC, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
    UNION ALL
    SELECT * FROM batch WHERE clientid IS NULL
),
rendered AS (
    SELECT *,
        (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
         FROM unnest(json_keys(clientname)) AS t(k)) AS clientname_norm
    FROM kept
)
SELECT
    md5(_airbyte_ab_id || '|' || '2024-02-01T00:00:00.000000Z') AS id,
    'insert' AS operation,
    true AS currentflag,
    CAST(NULL AS TIMESTAMPTZ) AS expdate,
    clientid,
    md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(clientname_norm, '{}') END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column,
    TIMESTAMP '2024-02-01 03:00:00' AS loaddate,
    json_extract_string(address, '$.city') AS address_city,
    json_extract_string(address, '$.governorate') AS address_governorate,
    (createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS client_createdat_local,
    (lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 2 HOUR AS client_modifiedat_local,
    3 AS utc,
    status AS client_status,
    json_extract_string(clientname, '$.en') AS clientname_en,
    clienttype,
    industrytype,
    numofemployees,
    salaryadvanceaccesslevel
FROM rendered
)
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM client_dimension d WHERE d.clientid = s.clientid)
UNION ALL
SELECT s.* FROM s JOIN client_dimension d ON d.clientid = s.clientid
WHERE d.currentflag AND d.hash_column <> s.hash_column
), u AS (
    SELECT *, 0 AS rnk FROM r UNION ALL SELECT *, 1 FROM e UNION ALL SELECT *, 2 FROM n
), best AS (
    SELECT * EXCLUDE (rnk, emitted, visible, record) FROM u LEFT JOIN (
        SELECT md5(_airbyte_ab_id || '|' || '2024-02-01T00:00:00.000000Z') AS id, max(_airbyte_emitted_at) AS emitted,
            max(_airbyte_normalized_at) AS visible, _airbyte_ab_id AS record
        FROM client_landing GROUP BY _airbyte_ab_id) USING (id)
    QUALIFY row_number() OVER (PARTITION BY hash_column ORDER BY rnk, emitted DESC NULLS LAST, visible DESC NULLS LAST, record DESC NULLS LAST, id) = 1
)
SELECT id, operation, currentflag, expdate, clientid, hash_column, loaddate, address_city, address_governorate, client_createdat_local, client_modifiedat_local, utc, client_status, clientname_en, clienttype, industrytype, numofemployees, salaryadvanceaccesslevel FROM client_dimension d WHERE d.hash_column NOT IN (SELECT hash_column FROM best)
UNION ALL
SELECT id, operation, currentflag, expdate, clientid, hash_column, loaddate, address_city, address_governorate, client_createdat_local, client_modifiedat_local, utc, client_status, clientname_en, clienttype, industrytype, numofemployees, salaryadvanceaccesslevel FROM best
