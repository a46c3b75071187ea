SELECT tourid, min(shows.tour_name) AS tour_name, count(DISTINCT showid) AS shows, count(DISTINCT uid) AS fans,
    count(DISTINCT (uid, showid)) AS attendances, min(read_date(shows.showdate)) AS first_date,
    max(read_date(shows.showdate)) AS last_date
FROM attendance JOIN shows USING (showid)
WHERE uid <> ''
GROUP BY tourid
