SELECT * FROM (VALUES
    ('attend_events', 'event', NULL, 11),
    ('heard_song_events', 'event', NULL, 17),
    ('review_events', 'event', NULL, 14),
    ('performance_profiles', 'group', 'performance_id', 21),
    ('show_profiles', 'group', 'show_id', 16),
    ('song_profiles', 'group', 'song_id', 7),
    ('user_profiles', 'user', NULL, 4)
) AS listed(model, record_type, group_key, column_count)
