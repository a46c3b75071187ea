-- uses: distinct_tracks, fan_visits
WITH listed AS (
    SELECT read_date(showdate) AS show_date, slug, count(DISTINCT uniqueid) AS slots FROM performances GROUP BY ALL
),
recorded AS (SELECT show_date, slug, count(*) AS tracks FROM distinct_tracks GROUP BY ALL),
compared AS (
    SELECT show_date, slug, coalesce(slots, 0) AS setlist_slots, coalesce(tracks, 0) AS recorded_tracks
    FROM listed FULL JOIN recorded USING (show_date, slug)
)
SELECT *,
    CASE WHEN recorded_tracks = 0 THEN 'not_recorded' WHEN setlist_slots = 0 THEN 'not_in_setlist'
        ELSE 'count_differs' END AS problem,
    (SELECT count(*) FROM fan_visits WHERE fan_visits.show_date = compared.show_date) AS fans
FROM compared
WHERE slug <> '' AND setlist_slots <> recorded_tracks
    AND show_date IN (SELECT show_date FROM listed INTERSECT SELECT date FROM metadata)
