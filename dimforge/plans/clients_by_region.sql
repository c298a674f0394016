-- Current clients by governorate, city and industry.
SELECT address_governorate, address_city, industrytype, count(DISTINCT clientid) AS clients,
       count(*) AS rows, sum(numofemployees) AS declared_employees
FROM client_dimension WHERE currentflag GROUP BY ALL
