-- Attendance per tour. A model is one Spark SQL query over the typed feeds.
WITH seats AS (
    SELECT DISTINCT uid, showid FROM attendance WHERE uid <> ''
),
tour_shows AS (
    SELECT tourid, showid, min(tour_name) AS tour_name, min(showdate) AS first_date, max(showdate) AS last_date
    FROM shows
    GROUP BY tourid, showid
),
audiences AS (
    SELECT tourid, count(DISTINCT uid) AS fans, count(*) AS attendances
    FROM seats JOIN tour_shows USING (showid)
    GROUP BY tourid
),
schedules AS (
    SELECT tourid, min(tour_name) AS tour_name, count(*) AS shows, min(first_date) AS first_date,
        max(last_date) AS last_date
    FROM tour_shows LEFT SEMI JOIN (SELECT DISTINCT showid FROM attendance WHERE uid <> '') USING (showid)
    GROUP BY tourid
)
SELECT schedules.tourid, tour_name, shows, fans, attendances, first_date, last_date
FROM schedules JOIN audiences ON schedules.tourid <=> audiences.tourid
