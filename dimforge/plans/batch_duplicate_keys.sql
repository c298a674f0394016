-- Keys sent more than once in one run's batch at 2024-02-01T00:00:00Z.
WITH c AS (
    SELECT DISTINCT ON (_airbyte_ab_id) * FROM client_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR >
          (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM client_dimension)
      AND clientid IS NOT NULL
), e AS (
    SELECT DISTINCT ON (_airbyte_ab_id) * FROM employee_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR >
          (SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01') FROM employee_dimension)
      AND clientemployeeid IS NOT NULL
)
SELECT 'client' AS entity, clientid AS business_key, count(*) AS records,
    count(DISTINCT md5(concat_ws('::',
        coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
        coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE
            (SELECT '{' || string_agg(to_json(x) || ':' || json_extract(clientname, '$."' || x || '"')::VARCHAR, ',' ORDER BY x) || '}'
             FROM unnest(json_keys(clientname)) AS t(x)) END, ''),
        coalesce(clienttype, ''), coalesce(clientcode, ''),
        coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
        coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
        coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, '')))) AS fingerprints
FROM c GROUP BY clientid HAVING count(*) > 1
UNION ALL
SELECT 'employee', clientemployeeid, count(*),
    count(DISTINCT md5(concat_ws('::',
        coalesce(clientemployeeid, ''), coalesce(mobilenumber, ''), coalesce(status, ''),
        coalesce(address, ''), coalesce(clientid, ''), coalesce(fullname, ''),
        coalesce(nationalid, ''), coalesce(salarytype, ''), coalesce(salary_aibyte_transform, ''),
        coalesce(iseligibleforclaimrequest::VARCHAR, ''), coalesce(iseligibleforadvancerequest::VARCHAR, ''),
        coalesce(advancerequestrequiresapproval::VARCHAR, ''))))
FROM e GROUP BY clientemployeeid HAVING count(*) > 1
