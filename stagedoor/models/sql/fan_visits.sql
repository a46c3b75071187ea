SELECT DISTINCT uid AS distinct_id, read_date(showdate) AS show_date
FROM attendance
WHERE uid <> '' AND show_date IS NOT NULL
