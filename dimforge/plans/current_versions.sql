-- Open versions of the client dimension, all columns.
SELECT * FROM client_dimension WHERE currentflag
