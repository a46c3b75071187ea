-- uses: answered_records
SELECT response_id, record_no, record ->> 'uid' AS uid, record ->> 'username' AS username,
    record ->> 'showid' AS showid,
    record ->> 'showdate' AS showdate, record ->> 'tour_name' AS tour_name, record ->> 'venue' AS venue,
    record ->> 'venueid' AS venueid
FROM answered_records
WHERE feed = 'attendance'
    AND request_key IN (SELECT shows.showid FROM shows WHERE read_date(shows.showdate) > '1980-01-01')
