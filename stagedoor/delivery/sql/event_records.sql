-- uses: all_events
SELECT event, distinct_id, epoch_ms(time) AS time_ms, nullif(latitude, 0) AS geo_latitude,
    nullif(longitude, 0) AS geo_longitude,
    concat_ws(',',
        if(latitude <> 0, '$latitude', NULL), if(longitude <> 0, '$longitude', NULL), 'distinct_id',
        if(duration_mins IS NULL, NULL, 'duration_mins'), 'era', 'insert_id',
        if(latitude = 0, 'latitude', NULL), if(longitude = 0, 'longitude', NULL),
        if(performance_id IS NULL, NULL, 'performance_id'), if(rating IS NULL, NULL, 'rating'),
        if(review IS NULL, NULL, 'review'), if(review_id IS NULL, NULL, 'review_id'),
        if(show_date IS NULL, NULL, 'show_date'), 'show_id', if(song_name IS NULL, NULL, 'song_name'),
        if(song_number IS NULL, NULL, 'song_number'), 'time', if(track_slug IS NULL, NULL, 'track_slug'),
        if(url IS NULL, NULL, 'url'), if(username IS NULL, NULL, 'username'), if(venue_id IS NULL, NULL, 'venue_id')
    ) AS property_names
FROM all_events
WHERE distinct_id <> '' AND time >= '2000-01-01 05:00:00'
