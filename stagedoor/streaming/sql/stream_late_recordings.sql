SELECT uid AS distinct_id, read_date(showdate) AS show_date, if(count(metadata.id) > 0, 'released', 'waiting') AS state,
    max(duration) AS duration_ms
FROM attendance LEFT JOIN metadata ON date = read_date(showdate)
WHERE uid <> '' AND show_date IS NOT NULL AND showid IN (SELECT showid FROM shows)
GROUP BY distinct_id, show_date
