-- uses: answered_records
WITH tracks AS (
    SELECT response_id, record, generate_subscripts(json_extract(record, '$.tracks[*]'), 1) AS track_no,
        unnest(json_extract(record, '$.tracks[*]')) AS track
    FROM answered_records
    WHERE feed = 'metadata' AND request_key IN (SELECT showdate FROM shows WHERE read_date(showdate) > '1980-01-01')
)
SELECT response_id, track_no, try_cast(record ->> 'date' AS DATE) AS show_date,
    (record ->> '$.venue.latitude')::DOUBLE AS latitude, (record ->> '$.venue.longitude')::DOUBLE AS longitude,
    (track ->> 'position')::BIGINT AS position, track ->> 'set_name' AS set_name, track ->> 'slug' AS slug,
    track ->> 'title' AS title, (track ->> 'duration')::BIGINT AS duration,
        (track ->> 'likes_count')::BIGINT AS likes_count,
    make_timestamp(epoch_us((track ->> 'updated_at')::TIMESTAMPTZ)) AS updated_at,
    coalesce(json_array_length(track, '$.tags'), 0)::BIGINT AS tag_count,
    coalesce(array_to_string(json_extract_string(track, '$.songs[*].slug'), ','), '') AS song_slugs
FROM tracks
