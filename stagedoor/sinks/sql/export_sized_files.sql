-- partial: file_name is free
SELECT row_number() OVER (ORDER BY showdate DESC NULLS LAST, showid, uid, username, venueid, venue,
    tour_name) AS row_no, *
FROM (SELECT read_date(attendance.showdate) AS showdate, showid, uid, username, venueid, venue, tour_name
    FROM attendance)
