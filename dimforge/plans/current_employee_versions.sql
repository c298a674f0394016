-- Open versions of the employee dimension, all columns.
SELECT * FROM employee_dimension WHERE currentflag
