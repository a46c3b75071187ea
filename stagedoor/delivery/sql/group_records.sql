-- uses: performance_profiles, show_profiles, song_profiles
-- partial: the layout of record is free
WITH survivors AS (
    SELECT 'performance_id' AS group_key, distinct_id, to_json(first(profile ORDER BY profile)) AS kept,
        count(*) AS source_rows
    FROM performance_profiles profile GROUP BY distinct_id
    UNION ALL
    SELECT 'show_id', distinct_id, to_json(first(profile ORDER BY profile)), count(*) FROM show_profiles profile
    GROUP BY distinct_id
    UNION ALL
    SELECT 'song_id', distinct_id, to_json(first(profile ORDER BY profile)), count(*) FROM song_profiles profile
    GROUP BY distinct_id
)
SELECT group_key, distinct_id, kept ->> 'name' AS name, kept ->> 'email' AS email, source_rows,
    array_to_string(
        list_sort([field FOR field IN json_keys(kept) IF field <> 'distinct_id' AND (kept ->> field) IS NOT NULL]), ','
    ) AS property_names
FROM survivors
WHERE distinct_id <> ''
