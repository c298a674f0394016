-- Fingerprint texts produced by more than one distinct tuple of rendered tracked values.
WITH r AS (
    SELECT DISTINCT ON (_airbyte_ab_id) * FROM client_landing
), v AS (
    SELECT clientid::VARCHAR AS v_clientid,
        planid::VARCHAR AS v_planid,
        status::VARCHAR AS v_status,
        CASE WHEN clientname IS NULL THEN NULL ELSE (SELECT '{' || string_agg(to_json(x) || ':' || json_extract(clientname, '$."' || x || '"')::VARCHAR, ',' ORDER BY x) || '}'
             FROM unnest(json_keys(clientname)) AS t(x)) END AS v_clientname,
        clienttype::VARCHAR AS v_clienttype,
        clientcode::VARCHAR AS v_clientcode,
        suspended::VARCHAR AS v_suspended,
        hasgroupwallet::VARCHAR AS v_hasgroupwallet,
        numofemployees::VARCHAR AS v_numofemployees,
        bankpaymentwalletid::VARCHAR AS v_bankpaymentwalletid,
        walletpaymentwalletid::VARCHAR AS v_walletpaymentwalletid,
        salaryadvanceaccesslevel::VARCHAR AS v_salaryadvanceaccesslevel
    FROM r
), t AS (
    SELECT concat_ws('::', coalesce(v_clientid, ''), coalesce(v_planid, ''), coalesce(v_status, ''), coalesce(v_clientname, ''), coalesce(v_clienttype, ''), coalesce(v_clientcode, ''), coalesce(v_suspended, ''), coalesce(v_hasgroupwallet, ''), coalesce(v_numofemployees, ''), coalesce(v_bankpaymentwalletid, ''), coalesce(v_walletpaymentwalletid, ''), coalesce(v_salaryadvanceaccesslevel, '')) AS txt,
           row(v_clientid, v_planid, v_status, v_clientname, v_clienttype, v_clientcode, v_suspended, v_hasgroupwallet, v_numofemployees, v_bankpaymentwalletid, v_walletpaymentwalletid, v_salaryadvanceaccesslevel) AS tup
    FROM v
)
SELECT md5(txt) AS hash_column, count(DISTINCT tup) AS tuples, count(*) AS records
FROM t GROUP BY txt HAVING count(DISTINCT tup) > 1
