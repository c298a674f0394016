-- Fingerprint of every employee record over its twelve tracked fields.
SELECT DISTINCT ON (_airbyte_ab_id) _airbyte_ab_id, clientemployeeid,
    md5(concat_ws('::',
        coalesce(clientemployeeid, ''), coalesce(mobilenumber, ''), coalesce(status, ''),
        coalesce(address, ''), coalesce(clientid, ''), coalesce(fullname, ''),
        coalesce(nationalid, ''), coalesce(salarytype, ''), coalesce(salary_aibyte_transform, ''),
        coalesce(iseligibleforclaimrequest::VARCHAR, ''), coalesce(iseligibleforadvancerequest::VARCHAR, ''),
        coalesce(advancerequestrequiresapproval::VARCHAR, ''))) AS hash_column
FROM employee_landing
