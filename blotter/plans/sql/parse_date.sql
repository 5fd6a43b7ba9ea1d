SELECT id, date, CAST(try_strptime(date, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS occurred_date
FROM incidents
