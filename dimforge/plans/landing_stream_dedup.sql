-- Every landed client record once, all columns.
SELECT DISTINCT ON (_airbyte_ab_id) * FROM client_landing
