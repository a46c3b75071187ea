-- uses: songs_by_date
-- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
WITH listed AS (SELECT read_date(showdate) AS show_date, slug AS setlist_slug FROM performances WHERE slug <> ''),
lost AS (SELECT * FROM songs_by_date EXCEPT SELECT * FROM listed),
spare AS (SELECT * FROM listed EXCEPT SELECT * FROM songs_by_date),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(track_slug || setlist_slug, '')), '') AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM lost JOIN spare USING (show_date)
),
nearest AS (
    SELECT show_date, track_slug, setlist_slug,
        levenshtein(translate(track_slug, letters, bytes), translate(setlist_slug, letters, bytes)) AS distance
    FROM pairs
    WHERE distance <= 4
    QUALIFY row_number() OVER (PARTITION BY show_date, track_slug ORDER BY distance, setlist_slug) = 1
)
SELECT * FROM lost LEFT JOIN nearest USING (show_date, track_slug)
