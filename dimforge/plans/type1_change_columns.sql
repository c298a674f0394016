-- Untracked columns changed in place by the refreshes at 2024-02-01T00:00:00Z.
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
), r AS (
    SELECT s.*, d.id AS rid FROM s JOIN client_dimension d ON d.clientid = s.clientid
    WHERE d.operation <> 'exp' AND d.hash_column = s.hash_column AND s.loaddate > d.loaddate
)
SELECT 'address_city' AS column_name, count(*) FILTER (WHERE s.address_city IS DISTINCT FROM d.address_city) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'address_governorate' AS column_name, count(*) FILTER (WHERE s.address_governorate IS DISTINCT FROM d.address_governorate) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'client_createdat_local' AS column_name, count(*) FILTER (WHERE s.client_createdat_local IS DISTINCT FROM d.client_createdat_local) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'client_modifiedat_local' AS column_name, count(*) FILTER (WHERE s.client_modifiedat_local IS DISTINCT FROM d.client_modifiedat_local) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'industrytype' AS column_name, count(*) FILTER (WHERE s.industrytype IS DISTINCT FROM d.industrytype) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'client_status' AS column_name, count(*) FILTER (WHERE s.client_status IS DISTINCT FROM d.client_status) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'clientname_en' AS column_name, count(*) FILTER (WHERE s.clientname_en IS DISTINCT FROM d.clientname_en) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'clienttype' AS column_name, count(*) FILTER (WHERE s.clienttype IS DISTINCT FROM d.clienttype) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'numofemployees' AS column_name, count(*) FILTER (WHERE s.numofemployees IS DISTINCT FROM d.numofemployees) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
UNION ALL SELECT 'salaryadvanceaccesslevel' AS column_name, count(*) FILTER (WHERE s.salaryadvanceaccesslevel IS DISTINCT FROM d.salaryadvanceaccesslevel) AS changed, count(*) AS refreshes FROM r s JOIN client_dimension d ON d.id = s.rid
