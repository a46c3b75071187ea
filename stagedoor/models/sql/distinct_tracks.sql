-- uses: recorded_tracks
SELECT date AS show_date, set_name, position, slug, performance_id, max(duration) AS duration
FROM recorded_tracks
GROUP BY ALL
