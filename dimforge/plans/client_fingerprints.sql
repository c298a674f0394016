-- Fingerprint of every client record over its twelve tracked fields.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) *,
        (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
         FROM unnest(json_keys(clientname)) AS t(k)) AS clientname_norm
    FROM client_landing
)
SELECT _airbyte_ab_id, clientid,
    md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(clientname_norm, '{}') END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash_column
FROM r
