-- uses: fan_songs
SELECT distinct_id, row_number() OVER (PARTITION BY distinct_id ORDER BY times_heard DESC, track_slug) AS place,
    track_slug, times_heard, first_heard, last_heard
FROM fan_songs
QUALIFY place <= 3
