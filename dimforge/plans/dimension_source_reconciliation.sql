-- Each key landed by 2024-01-01 or stored, with the first verdict that holds.
WITH sent AS (
    SELECT 'client' AS dimension, clientid AS business_key, _airbyte_emitted_at AS emitted, _airbyte_normalized_at AS visible, _airbyte_ab_id AS record,
        md5(concat_ws('::',
            coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
            coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(
                (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
                 FROM unnest(json_keys(clientname)) AS t(k)), '{}') END, ''),
            coalesce(clienttype, ''), coalesce(clientcode, ''),
            coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
            coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
            coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS hash
    FROM client_landing
    UNION ALL
    SELECT 'employee', clientemployeeid, _airbyte_emitted_at, _airbyte_normalized_at, _airbyte_ab_id,
        md5(concat_ws('::',
            coalesce(clientemployeeid, ''), coalesce(mobilenumber, ''), coalesce(status, ''),
            coalesce(address, ''), coalesce(clientid, ''), coalesce(fullname, ''),
            coalesce(nationalid, ''), coalesce(salarytype, ''), coalesce(salary_aibyte_transform, ''),
            coalesce(iseligibleforclaimrequest::VARCHAR, ''), coalesce(iseligibleforadvancerequest::VARCHAR, ''),
            coalesce(advancerequestrequiresapproval::VARCHAR, '')))
    FROM employee_landing
),
landed AS (
    SELECT * FROM sent
    WHERE business_key IS NOT NULL AND emitted IS NOT NULL AND visible <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY dimension, business_key ORDER BY emitted DESC, visible DESC, record DESC) = 1
),
versions AS (
    SELECT 'client' AS dimension, clientid AS business_key, hash_column, currentflag FROM client_dimension
    UNION ALL
    SELECT 'employee', employeeid, hash_column, currentflag FROM employee_dimension
),
stored AS (
    SELECT dimension, business_key, count(*) FILTER (currentflag) AS n, any_value(hash_column) FILTER (currentflag) AS hash
    FROM versions WHERE business_key IS NOT NULL GROUP BY ALL
)
SELECT dimension, business_key,
    CASE WHEN l.hash IS NULL THEN 'unlanded' WHEN s.n IS NULL THEN 'missing' WHEN s.n = 0 THEN 'closed' WHEN s.n > 1 THEN 'split'
         WHEN s.hash <> l.hash THEN 'stale' ELSE 'match' END AS verdict,
    l.hash AS landed_hash, CASE WHEN s.n = 1 THEN s.hash END AS stored_hash, l.emitted AS last_emitted
FROM landed l FULL JOIN stored s USING (dimension, business_key)
