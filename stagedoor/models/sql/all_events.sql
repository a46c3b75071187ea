-- uses: attend_events, heard_song_events, review_events
SELECT 'attend_events' AS model, * FROM attend_events
UNION ALL BY NAME SELECT 'heard_song_events' AS model, * FROM heard_song_events
UNION ALL BY NAME SELECT 'review_events' AS model, * FROM review_events
