SELECT * REPLACE (read_date(claim.showdate) AS showdate)
FROM (
    SELECT record ->> 'uid' AS uid, record ->> 'username' AS username, record ->> 'showid' AS showid,
        record ->> 'showdate' AS showdate, record ->> 'tour_name' AS tour_name, record ->> 'venue' AS venue,
        record ->> 'venueid' AS venueid, CASE WHEN record IS NULL THEN line END AS bad_line
    FROM (SELECT line, json_object_in(line) AS record FROM landing_lines WHERE file_name = 'attendance.json')
    WHERE trim(line, ' ') <> ''
) claim
