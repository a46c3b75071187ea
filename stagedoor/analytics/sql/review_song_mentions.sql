-- uses: latest_reviews
WITH texts AS (
    SELECT *, translate(review_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM latest_reviews
),
titles AS (
    SELECT DISTINCT songid, translate(song, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title
    FROM songs WHERE song <> ''
),
occurrences AS (
    SELECT reviewid, songid, uid, showid, place, place + length(title) AS stop
    FROM (SELECT *, unnest(range(1, length(text) + 1)) AS place FROM texts JOIN titles ON contains(text, title))
    WHERE CASE WHEN substring(text, place, length(title)) = title
        THEN NOT regexp_matches((' ' || text)[place] || (text || ' ')[place + length(title)], '[\p{L}\p{Nd}]') END
)
SELECT reviewid AS review_id, songid AS song_id, uid AS distinct_id, showid AS show_id,
    count(DISTINCT place) AS mentions, min(place) AS first_at,
    EXISTS (FROM performances slot WHERE slot.showid = own.showid AND slot.songid = own.songid) AS played
FROM occurrences own
WHERE NOT EXISTS (
    FROM occurrences other
    WHERE other.reviewid = own.reviewid AND other.place <= own.place AND other.stop >= own.stop
        AND other.stop - other.place > own.stop - own.place
)
GROUP BY reviewid, songid, uid, showid
