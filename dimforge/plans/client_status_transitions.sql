-- Status changes between consecutive client versions.
WITH p AS (
    SELECT lag(client_status) OVER w AS from_status, client_status AS to_status, row_number() OVER w AS rn
    FROM client_dimension WHERE clientid IS NOT NULL
    WINDOW w AS (PARTITION BY clientid ORDER BY loaddate NULLS FIRST, currentflag NULLS FIRST, expdate NULLS FIRST, id NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions FROM p
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
