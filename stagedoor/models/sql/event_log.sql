-- uses: all_events
SELECT event, distinct_id, time, show_id, venue_id, performance_id, song_number, review_id, rating, duration_mins, era
FROM all_events
