-- JSON name and address members of every client record as text.
SELECT DISTINCT ON (_airbyte_ab_id) _airbyte_ab_id, clientid,
    json_extract_string(clientname, '$.en') AS clientname_en,
    json_extract_string(clientname, '$.ar') AS clientname_ar,
    json_extract_string(address, '$.governorate') AS address_governorate,
    json_extract_string(address, '$.city') AS address_city,
    json_extract_string(address, '$.street') AS address_street
FROM client_landing
