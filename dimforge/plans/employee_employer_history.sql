-- Each employee's versions, cut wherever the employer's next version begins.
WITH sent_clients AS (
    SELECT *,
        (SELECT '{' || string_agg(to_json(k) || ':' || json_extract(clientname, '$."' || k || '"')::VARCHAR, ',' ORDER BY k) || '}'
         FROM unnest(json_keys(clientname)) AS t(k)) AS clientname_norm
    FROM client_landing
    WHERE clientid IS NOT NULL AND _airbyte_emitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clientid, _airbyte_emitted_at
                               ORDER BY _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
),
sent AS (
    SELECT 'client' AS kind, clientid AS key, _airbyte_emitted_at AS moment, clientid, status, NULL AS salarytype, clienttype, salaryadvanceaccesslevel,
        md5(concat_ws('::',
            coalesce(clientid, ''), coalesce(planid, ''), coalesce(status, ''),
            coalesce(CASE WHEN clientname IS NULL THEN NULL ELSE coalesce(clientname_norm, '{}') END, ''),
            coalesce(clienttype, ''), coalesce(clientcode, ''),
            coalesce(suspended::VARCHAR, ''), coalesce(hasgroupwallet::VARCHAR, ''),
            coalesce(numofemployees::VARCHAR, ''), coalesce(bankpaymentwalletid, ''),
            coalesce(walletpaymentwalletid, ''), coalesce(salaryadvanceaccesslevel, ''))) AS state
    FROM sent_clients
    UNION ALL
    SELECT * FROM (
        SELECT 'employee', clientemployeeid, _airbyte_emitted_at, clientid, status, salarytype, NULL, NULL,
            md5(concat_ws('::',
                coalesce(clientemployeeid, ''), coalesce(mobilenumber, ''), coalesce(status, ''),
                coalesce(address, ''), coalesce(clientid, ''), coalesce(fullname, ''),
                coalesce(nationalid, ''), coalesce(salarytype, ''), coalesce(salary_aibyte_transform, ''),
                coalesce(iseligibleforclaimrequest::VARCHAR, ''), coalesce(iseligibleforadvancerequest::VARCHAR, ''),
                coalesce(advancerequestrequiresapproval::VARCHAR, '')))
        FROM employee_landing
        WHERE clientemployeeid IS NOT NULL AND _airbyte_emitted_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY clientemployeeid, _airbyte_emitted_at
                                   ORDER BY _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
    )
),
flagged AS (
    SELECT *, (state IS DISTINCT FROM lag(state) OVER (PARTITION BY kind, key ORDER BY moment))::BIGINT AS begins FROM sent
),
numbered AS (
    SELECT *, CAST(sum(begins) OVER (PARTITION BY kind, key ORDER BY moment) AS BIGINT) AS version_no FROM flagged
),
versions AS (
    SELECT kind, key, version_no, min(moment) AS valid_from, lead(min(moment)) OVER (PARTITION BY kind, key ORDER BY version_no) AS valid_to,
        arg_max(struct_pack(clientid := clientid, status := status, salarytype := salarytype, clienttype := clienttype,
                            salaryadvanceaccesslevel := salaryadvanceaccesslevel), moment) AS last
    FROM numbered GROUP BY kind, key, version_no
),
employees AS (SELECT *, last.clientid AS clientid FROM versions WHERE kind = 'employee'),
clients AS (SELECT * FROM versions WHERE kind = 'client'),
begins AS (
    SELECT key, version_no, valid_from AS moment FROM employees
    UNION
    SELECT e.key, e.version_no, c.valid_from FROM employees e JOIN clients c ON c.key = e.clientid
    WHERE c.valid_from > e.valid_from AND (e.valid_to IS NULL OR c.valid_from < e.valid_to)
),
pieces AS (
    SELECT b.key, b.moment, lead(b.moment) OVER (PARTITION BY b.key ORDER BY b.moment) AS ended, e.clientid, e.last
    FROM begins b JOIN employees e ON e.key = b.key AND e.version_no = b.version_no
)
SELECT p.key AS employeeid, p.moment AS valid_from, p.ended AS valid_to, p.clientid, p.last.status AS employee_status,
    p.last.salarytype AS employee_salarytype, c.version_no AS client_version_no, c.last.status AS client_status,
    c.last.clienttype AS clienttype, c.last.salaryadvanceaccesslevel AS salaryadvanceaccesslevel
FROM pieces p LEFT JOIN clients c ON c.key = p.clientid AND c.valid_from <= p.moment AND (c.valid_to IS NULL OR p.moment < c.valid_to)
