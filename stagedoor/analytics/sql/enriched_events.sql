-- uses: dedupe_events, user_records, show_profiles, performance_profiles, song_profiles
WITH kept_shows AS (SELECT unnest(first(profile ORDER BY profile)) FROM show_profiles profile GROUP BY distinct_id),
kept_performances AS (
    SELECT unnest(first(profile ORDER BY profile)) FROM performance_profiles profile GROUP BY distinct_id
),
kept_songs AS (SELECT unnest(first(profile ORDER BY profile)) FROM song_profiles profile GROUP BY distinct_id)
SELECT e.event, e.distinct_id, e.time, e.performance_id, e.show_id, fan.name AS fan_name, fan.created AS fan_created,
    night.name AS show_name, night.country AS show_country, night.likes AS show_likes,
    played.song_id, played.set_name, played.gap, played.transition, song.name AS song_name, song.email AS song_artist
FROM dedupe_events e
LEFT JOIN user_records fan ON fan.distinct_id = e.distinct_id
LEFT JOIN kept_shows night ON night.distinct_id = nullif(e.show_id, '')
LEFT JOIN kept_performances played ON played.distinct_id = nullif(e.performance_id, '')
LEFT JOIN kept_songs song ON song.distinct_id = nullif(played.song_id, '')
WHERE e.distinct_id <> '' AND e.time IS NOT NULL
