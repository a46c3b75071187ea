-- uses: fan_songs
WITH unheard AS (
    SELECT * FROM (SELECT DISTINCT distinct_id FROM fan_visits), (SELECT DISTINCT track_slug FROM songs_by_date)
    EXCEPT SELECT distinct_id, track_slug FROM fan_songs
)
SELECT distinct_id, row_number() OVER (PARTITION BY distinct_id ORDER BY dates_played DESC, track_slug) AS place,
    track_slug, dates_played
FROM unheard JOIN (SELECT track_slug, count(*) AS dates_played FROM songs_by_date GROUP BY ALL) USING (track_slug)
QUALIFY place <= 3
