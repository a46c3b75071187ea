-- uses: fan_seats
WITH witnessed AS (
    SELECT distinct_id, uniqueid, song, read_number(performances.gap) AS gap,
        uniqueid IN (SELECT uniqueid FROM notes) AS is_noted
    FROM fan_seats JOIN performances ON showid = show_id
)
SELECT distinct_id, count(DISTINCT uniqueid) AS witnessed, count(DISTINCT uniqueid) FILTER (is_noted) AS noted,
    max(gap) AS rarest_gap,
    first(uniqueid ORDER BY gap DESC, uniqueid, song) FILTER (gap IS NOT NULL) AS rarest_id,
    first(song ORDER BY gap DESC, uniqueid, song) FILTER (gap IS NOT NULL) AS rarest_song
FROM witnessed
GROUP BY distinct_id
