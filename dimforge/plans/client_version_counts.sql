-- Stored versions per client and how often it changed.
SELECT clientid, count(*) AS versions,
       count(*) FILTER (WHERE NOT currentflag) AS expired,
       count(*) FILTER (WHERE currentflag) AS current,
       count(DISTINCT hash_column) AS distinct_hashes,
       min(client_createdat_local) AS first_created, max(loaddate) AS last_loaded
FROM client_dimension WHERE clientid IS NOT NULL GROUP BY clientid
