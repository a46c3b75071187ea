WITH visited AS (
    SELECT uid AS distinct_id, venueid AS venue_id, min(venuename) AS venue_name, count(DISTINCT showid) AS shows,
        min(read_date(showdate)) AS first_visit, max(read_date(showdate)) AS last_visit
    FROM attendance LEFT JOIN venues USING (venueid)
    WHERE uid <> '' AND venueid <> ''
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY distinct_id
    ORDER BY shows DESC, last_visit DESC NULLS LAST, venue_id) = 1 AS favourite
FROM visited
