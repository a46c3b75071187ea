-- uses: recorded_tracks
SELECT DISTINCT date AS show_date, slug AS track_slug FROM recorded_tracks WHERE slug <> ''
