-- uses: recorded_tracks
WITH listed AS (
    SELECT showid, min(read_date(showdate)) AS show_date, count(*) AS listings
    FROM shows GROUP BY showid HAVING count(DISTINCT read_date(showdate)) = 1
),
wrong AS (
    SELECT uid, showid, read_date(showdate) AS claimed_date, show_date, listings, count(*) AS claims
    FROM attendance JOIN listed USING (showid)
    WHERE claimed_date IS DISTINCT FROM show_date
    GROUP BY ALL
)
SELECT uid AS distinct_id, showid AS show_id, claimed_date, show_date, claims,
    claims * listings * (SELECT count(*) FROM recorded_tracks WHERE date = claimed_date) AS heard_now,
    claims * listings * (SELECT count(*) FROM recorded_tracks WHERE date = show_date) AS heard_if_repaired
FROM wrong
