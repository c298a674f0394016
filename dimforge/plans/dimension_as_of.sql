-- Versions in effect at 2023-07-01T00:00:00Z, with periods derived from the closings.
WITH dated AS (
    SELECT *, CAST(expdate AT TIME ZONE 'UTC' AS TIMESTAMP) - INTERVAL 3 HOUR AS valid_to FROM client_dimension
), periods AS (
    SELECT d.*, coalesce(
        (SELECT max(o.valid_to) FROM dated o
         WHERE o.clientid = d.clientid AND o.id <> d.id AND (d.valid_to IS NULL OR o.valid_to < d.valid_to)),
        d.client_createdat_local - INTERVAL 3 HOUR) AS valid_from
    FROM dated d
)
SELECT id, clientid, valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to, hash_column, clientname_en, clienttype, client_status,
    industrytype, address_governorate, address_city, numofemployees, salaryadvanceaccesslevel,
    client_createdat_local, client_modifiedat_local
FROM periods
WHERE (valid_from IS NULL OR valid_from <= TIMESTAMP '2023-07-01') AND (valid_to IS NULL OR valid_to > TIMESTAMP '2023-07-01')
