WITH versions AS (
    SELECT 'users' AS feed, nullif(uid, '') AS id, count(*) AS copies FROM users record GROUP BY id, record
    UNION ALL SELECT 'shows', nullif(showid, '') AS id, count(*) FROM shows record GROUP BY id, record
    UNION ALL SELECT 'venues', nullif(venueid, '') AS id, count(*) FROM venues record GROUP BY id, record
    UNION ALL SELECT 'songs', nullif(songid, '') AS id, count(*) FROM songs record GROUP BY id, record
    UNION ALL SELECT 'notes', nullif(uniqueid, '') AS id, count(*) FROM notes record GROUP BY id, record
    UNION ALL SELECT 'performances', nullif(uniqueid, '') AS id, count(*) FROM performances record GROUP BY id, record
    UNION ALL SELECT 'metadata', date::VARCHAR, count(*) FROM metadata record GROUP BY date, record
    UNION ALL SELECT 'reviews', nullif(reviewid, '') AS id, count(*) FROM reviews record GROUP BY id, record
    UNION ALL SELECT 'attendance', CASE WHEN uid <> '' AND showid <> '' THEN to_json([uid, showid])::VARCHAR END AS id,
        count(*)
    FROM attendance record GROUP BY id, record
),
ids AS (SELECT feed, id, sum(copies) AS copies, count(*) AS versions FROM versions GROUP BY ALL)
SELECT feed, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS keyless,
    count(id) AS distinct_keys, count(id) FILTER (copies > 1) AS repeated_keys,
        count(id) FILTER (versions > 1) AS conflicting_keys
FROM unnest(['users', 'shows', 'venues', 'songs', 'notes', 'performances', 'metadata', 'reviews',
    'attendance']) names(feed)
LEFT JOIN ids USING (feed)
GROUP BY feed
