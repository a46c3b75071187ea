WITH partners AS (
    SELECT showid, night,
        (SELECT count(*) FROM shows WHERE shows.showid = claim.showid) AS listings,
        (SELECT count(*) FROM metadata WHERE date = night) AS recordings,
        (SELECT coalesce(sum(len(metadata.tracks)), 0) FROM metadata WHERE date = night) AS tracks
    FROM (SELECT showid, read_date(showdate) AS night FROM attendance) claim
)
SELECT showid AS show_id,
    CASE WHEN listings = 0 THEN 'unknown_show' WHEN night IS NULL THEN 'bad_date'
        WHEN recordings = 0 THEN 'no_recording'
        WHEN tracks = 0 THEN 'no_tracks' ELSE 'complete' END AS outcome,
    count(*) AS attendance_rows, sum(listings * recordings)::BIGINT AS attend_events,
        sum(listings * tracks)::BIGINT AS heard_events
FROM partners
GROUP BY ALL
