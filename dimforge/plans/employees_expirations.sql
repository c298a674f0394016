-- Employee expirations at 2024-02-01T00:00:00Z.
WITH s AS (
WITH wm AS (
    SELECT coalesce(max(loaddate), TIMESTAMP '1900-01-01 00:00:00') AS w FROM employee_dimension
),
batch AS (
    SELECT DISTINCT ON (_airbyte_ab_id) *
    FROM employee_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
      AND _airbyte_emitted_at IS NOT NULL
      AND (_airbyte_emitted_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR > (SELECT w FROM wm)
),
kept AS (
    SELECT * FROM batch WHERE clientemployeeid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY clientemployeeid
        ORDER BY _airbyte_emitted_at DESC, _airbyte_normalized_at DESC, _airbyte_ab_id DESC) = 1
    UNION ALL
    SELECT * FROM batch WHERE clientemployeeid IS NULL
),
employers AS (
    SELECT DISTINCT clientid FROM client_landing
    WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND clientid IS NOT NULL
)
SELECT
    md5(k._airbyte_ab_id || '|' || '2024-02-01T00:00:00.000000Z') AS id,
    k.advancerequestrequiresapproval,
    e.clientid AS clientid,
    true AS currentflag,
    (k.createdat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS employee_createdat_local,
    (k.deletedtime::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS employee_deletedat_local,
    k.clientemployeeid AS employeeid,
    (k.lastmodifiedat::TIMESTAMPTZ AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS employee_modifiedat_local,
    3 AS utc,
    k.mobilenumber AS employee_mobile,
    k.salarytype AS employee_salarytype,
    k.status AS employee_status,
    CAST(NULL AS TIMESTAMPTZ) AS expdate,
    md5(concat_ws('::',
        coalesce(k.clientemployeeid, ''), coalesce(k.mobilenumber, ''), coalesce(k.status, ''),
        coalesce(k.address, ''), coalesce(k.clientid, ''), coalesce(k.fullname, ''),
        coalesce(k.nationalid, ''), coalesce(k.salarytype, ''), coalesce(k.salary_aibyte_transform, ''),
        coalesce(k.iseligibleforclaimrequest::VARCHAR, ''), coalesce(k.iseligibleforadvancerequest::VARCHAR, ''),
        coalesce(k.advancerequestrequiresapproval::VARCHAR, ''))) AS hash_column,
    k.iseligibleforadvancerequest,
    k.iseligibleforclaimrequest,
    TIMESTAMP '2024-02-01 03:00:00' AS loaddate,
    'insert' AS operation,
    k.tookfirstsalary
FROM kept k LEFT JOIN employers e ON k.clientid = e.clientid
)
SELECT d.id, d.advancerequestrequiresapproval, d.clientid, false AS currentflag, d.employee_createdat_local, d.employee_deletedat_local, d.employeeid, d.employee_modifiedat_local, d.utc, d.employee_mobile, d.employee_salarytype, d.employee_status, TIMESTAMPTZ '2024-02-01 03:00:00+00' AS expdate, d.hash_column, d.iseligibleforadvancerequest, d.iseligibleforclaimrequest, TIMESTAMP '2024-02-01 03:00:00' AS loaddate, 'exp' AS operation, d.tookfirstsalary
FROM s JOIN employee_dimension d ON d.employeeid = s.employeeid
WHERE d.currentflag AND d.hash_column <> s.hash_column AND s.loaddate > d.loaddate
