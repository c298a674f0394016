-- Current employees with their employer's current attributes.
SELECT e.id AS employee_row_id, e.employeeid, e.employee_status, e.employee_salarytype,
       e.iseligibleforadvancerequest, e.clientid, c.id AS client_row_id, c.client_status, c.clientname_en,
       c.clienttype, c.industrytype, c.address_governorate
FROM employee_dimension e
LEFT JOIN client_dimension c ON c.currentflag AND c.clientid = e.clientid
WHERE e.currentflag
