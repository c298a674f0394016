-- Every version of each client: consecutive records with one fingerprint, from the first
-- record's emission until the next version's.
WITH counted AS (
    SELECT *,
        (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
         FROM unnest(json_keys(clientname)) AS t(k)) AS clientname_norm
    FROM client_landing
    WHERE clientid IS NOT NULL AND _airbyte_emitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clientid, _airbyte_emitted_at
                               ORDER BY _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
),
hashed AS (
    SELECT *, md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(clientname_norm, '{}') END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column
    FROM counted
),
flagged AS (
    SELECT *, (hash_column IS DISTINCT FROM lag(hash_column) OVER (PARTITION BY clientid ORDER BY _airbyte_emitted_at))::BIGINT AS begins
    FROM hashed
),
numbered AS (
    SELECT *, CAST(sum(begins) OVER (PARTITION BY clientid ORDER BY _airbyte_emitted_at) AS BIGINT) AS version_no FROM flagged
),
periods AS (
    SELECT *, min(_airbyte_emitted_at) OVER v AS valid_from, count(*) OVER v AS records FROM numbered
    WINDOW v AS (PARTITION BY clientid, version_no)
    QUALIFY row_number() OVER (PARTITION BY clientid, version_no ORDER BY _airbyte_emitted_at DESC) = 1
)
SELECT clientid, version_no, valid_from,
    lead(valid_from) OVER (PARTITION BY clientid ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS currentflag,
    hash_column, records,
    json_extract_string(clientname, '$.en') AS clientname_en,
    clienttype, status AS client_status, industrytype,
    json_extract_string(address, '$.governorate') AS address_governorate,
    json_extract_string(address, '$.city') AS address_city,
    numofemployees, salaryadvanceaccesslevel,
    (createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS client_createdat_local,
    (lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 2 HOUR AS client_modifiedat_local
FROM periods
