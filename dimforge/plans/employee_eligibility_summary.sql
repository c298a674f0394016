-- Eligibility of current employees per employer and salary type.
SELECT clientid, employee_salarytype, count(*) AS employees,
       count(*) FILTER (WHERE iseligibleforadvancerequest) AS advance_eligible,
       count(*) FILTER (WHERE iseligibleforclaimrequest) AS claim_eligible,
       count(*) FILTER (WHERE advancerequestrequiresapproval) AS needs_approval,
       count(*) FILTER (WHERE advancerequestrequiresapproval IS NULL) AS unknown_approval,
       count(*) FILTER (WHERE tookfirstsalary) AS paid_once
FROM employee_dimension WHERE currentflag GROUP BY ALL
