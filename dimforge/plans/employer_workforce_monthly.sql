-- Headcounts at each month's start and end, looked up employee by employee.
WITH records AS (
    SELECT clientemployeeid AS employee, CASE WHEN deletedtime IS NULL THEN clientid END AS employer,
        _airbyte_emitted_at AT TIME ZONE 'UTC' AS emitted, _airbyte_normalized_at AS visible, _airbyte_ab_id AS record
    FROM employee_landing WHERE clientemployeeid IS NOT NULL AND _airbyte_emitted_at IS NOT NULL
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(emitted)), date_trunc('month', max(emitted)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS start
    FROM records
),
belongs AS (
    SELECT m.start, r.employee, r.employer FROM months m JOIN records r ON r.emitted < m.start
    QUALIFY row_number() OVER (PARTITION BY m.start, r.employee ORDER BY r.emitted DESC, r.visible DESC, r.record DESC) = 1
),
steps AS (
    SELECT m.start AS month, n.employee, o.employer AS old, n.employer AS new
    FROM months m JOIN belongs n ON n.start = m.start + INTERVAL 1 MONTH LEFT JOIN belongs o ON o.start = m.start AND o.employee = n.employee
),
sides AS (
    SELECT old AS clientid, month, 1 AS opening, (new IS DISTINCT FROM old)::INT AS leavers, 0 AS joiners, 0 AS transferred_in,
        (new IS DISTINCT FROM old AND new IS NOT NULL)::INT AS transferred_out, 0 AS closing FROM steps WHERE old IS NOT NULL
    UNION ALL
    SELECT new, month, 0, 0, (new IS DISTINCT FROM old)::INT, (new IS DISTINCT FROM old AND old IS NOT NULL)::INT, 0, 1 FROM steps WHERE new IS NOT NULL
)
SELECT clientid, month::DATE AS month, sum(opening)::BIGINT AS opening, sum(joiners)::BIGINT AS joiners, sum(leavers)::BIGINT AS leavers,
    sum(transferred_in)::BIGINT AS transferred_in, sum(transferred_out)::BIGINT AS transferred_out, sum(closing)::BIGINT AS closing
FROM sides GROUP BY ALL
