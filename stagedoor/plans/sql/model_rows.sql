-- uses: all_events, performance_profiles, show_profiles, song_profiles, user_profiles
-- Every row of the seven standard models, with what delivery does with it.
SELECT *, CASE WHEN coalesce(distinct_id, '') = '' OR (model LIKE '%events' AND time IS NULL) THEN 'rejected'
    WHEN time < '2000-01-01 05:00:00' THEN 'too_early' ELSE 'sent' END AS fate
FROM (
    SELECT model, distinct_id, time, insert_id, performance_id FROM all_events
    UNION ALL BY NAME SELECT 'performance_profiles' AS model, distinct_id FROM performance_profiles
    UNION ALL BY NAME SELECT 'show_profiles' AS model, distinct_id FROM show_profiles
    UNION ALL BY NAME SELECT 'song_profiles' AS model, distinct_id FROM song_profiles
    UNION ALL BY NAME SELECT 'user_profiles' AS model, distinct_id FROM user_profiles
)
