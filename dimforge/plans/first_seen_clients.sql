-- First emission and arrival of each client, and whether the dimension knew it.
SELECT clientid, min(_airbyte_emitted_at) AS first_emitted, min(_airbyte_normalized_at) AS first_visible,
       count(DISTINCT _airbyte_ab_id) AS records,
       clientid IN (SELECT clientid FROM client_dimension WHERE clientid IS NOT NULL) AS in_dimension
FROM client_landing WHERE clientid IS NOT NULL GROUP BY clientid
