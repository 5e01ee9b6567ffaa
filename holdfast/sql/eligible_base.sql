-- A month of the mart without staff and test customers.
-- Parameter: month, the month's first day.
SELECT *
FROM monthly_mart
WHERE dt = CAST(:month AS DATE)
  AND cust_level NOT IN ('employee', 'TEST')
