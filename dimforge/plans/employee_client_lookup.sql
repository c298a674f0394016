-- Employer of each visible employee record resolved among visible client records.
SELECT DISTINCT ON (e._airbyte_ab_id) e._airbyte_ab_id, e.clientemployeeid, e.clientid AS sent_clientid,
       CASE WHEN e.clientid IN (SELECT clientid FROM client_landing
                                WHERE _airbyte_normalized_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00')
            THEN e.clientid END AS resolved_clientid
FROM employee_landing e WHERE e._airbyte_normalized_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
