SELECT * EXCLUDE (track), track.set_name, track.position, track.slug, track.title, track.duration, track.likes_count,
    track.mp3_url, track.tags, concat_ws('-', date, track.set_name, track.position, track.slug) AS performance_id
FROM (
    SELECT date, venue.latitude AS latitude, venue.longitude AS longitude, album_cover_url, tour_name,
        unnest(tracks) AS track
    FROM metadata
)
