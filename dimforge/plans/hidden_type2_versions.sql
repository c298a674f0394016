-- Version pairs of one client with different fingerprints but equal shown attributes.
SELECT a.clientid, a.id AS id_a, b.id AS id_b
FROM client_dimension a JOIN client_dimension b
  ON a.clientid = b.clientid AND a.id < b.id AND a.hash_column <> b.hash_column
 AND a.client_status IS NOT DISTINCT FROM b.client_status
 AND a.clientname_en IS NOT DISTINCT FROM b.clientname_en
 AND a.clienttype IS NOT DISTINCT FROM b.clienttype
 AND a.numofemployees IS NOT DISTINCT FROM b.numofemployees
 AND a.salaryadvanceaccesslevel IS NOT DISTINCT FROM b.salaryadvanceaccesslevel
