-- Staged clients at 2024-02-01T00:00:00Z with no stored version at all.
WITH wm AS (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') AS w FROM client_dimension),
batch AS (
    SELECT DISTINCT ON (_airbyte_ab_id) * FROM client_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR > (SELECT w FROM wm)
),
kept AS (
    SELECT * FROM batch WHERE clientid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clientid
        ORDER BY _airbyte_emitted_at DESC, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
    UNION ALL SELECT * FROM batch WHERE clientid IS NULL
)
SELECT k.clientid,
    md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE
            (SELECT '{' || string_agg(to_json(x) || ':' || json_extract(clientname, '$."' || x || '"')::VARCHAR, ',' ORDER BY x) || '}'
             FROM unnest(json_keys(clientname)) AS t(x)) END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM client_dimension d WHERE d.clientid = k.clientid)
