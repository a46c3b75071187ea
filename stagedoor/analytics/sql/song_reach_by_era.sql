-- uses: heard_song_events, performance_profiles, song_profiles
WITH hearings AS (SELECT DISTINCT distinct_id, performance_id, era FROM heard_song_events WHERE distinct_id <> ''),
links AS (SELECT distinct_id AS performance_id, min(nullif(song_id, '')) AS song_id FROM performance_profiles
    GROUP BY ALL),
names AS (SELECT distinct_id AS song_id, min(name) AS song_name FROM song_profiles GROUP BY ALL)
SELECT song_id, era, song_name, count(DISTINCT performance_id) AS performances, count(*) AS hearings,
    count(DISTINCT distinct_id) AS fans
FROM hearings LEFT JOIN links USING (performance_id) LEFT JOIN names USING (song_id)
GROUP BY ALL
