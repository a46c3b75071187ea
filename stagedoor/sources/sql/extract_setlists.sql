-- uses: answered_records
SELECT * REPLACE (
    read_date(slot.showdate) AS showdate, read_number(slot.position) AS position, read_number(slot.gap) AS gap,
    read_number(slot.reviews) AS reviews
)
FROM (
    SELECT response_id, record_no, record ->> 'uniqueid' AS uniqueid, record ->> 'showid' AS showid,
        record ->> 'showdate' AS showdate, record ->> 'set' AS set_code, record ->> 'position' AS position,
        record ->> 'songid' AS songid, record ->> 'slug' AS slug, record ->> 'trans_mark' AS trans_mark,
        record ->> 'gap' AS gap, record ->> 'reviews' AS reviews
    FROM answered_records
    WHERE feed = 'performances'
        AND request_key IN (SELECT shows.showdate FROM shows WHERE read_date(shows.showdate) > '1980-01-01')
) slot
