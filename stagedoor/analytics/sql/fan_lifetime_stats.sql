-- uses: fan_visits, distinct_tracks
SELECT fans.distinct_id, count(DISTINCT show_date) AS visits, min(show_date) AS first_visit,
    max(show_date) AS last_visit,
    count(performance_id) AS tracks_heard, count(DISTINCT nullif(slug, '')) AS songs_heard,
    coalesce(sum(duration), 0)::BIGINT AS listening_ms,
    (SELECT count(DISTINCT reviewid) FROM reviews WHERE uid = fans.distinct_id) AS reviews
FROM (SELECT DISTINCT uid AS distinct_id FROM users WHERE uid <> '') fans
LEFT JOIN fan_visits USING (distinct_id)
LEFT JOIN distinct_tracks USING (show_date)
GROUP BY fans.distinct_id
