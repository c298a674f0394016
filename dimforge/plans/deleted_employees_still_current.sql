-- Current employee versions whose source marked them deleted.
SELECT id, employeeid, clientid, employee_deletedat_local, loaddate
FROM employee_dimension WHERE currentflag AND employee_deletedat_local IS NOT NULL
