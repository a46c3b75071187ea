-- uses: fan_songs
WITH counted AS (
    SELECT distinct_id, show_date, count(track_slug) AS songs, count(*) FILTER (first_heard = show_date) AS new_songs
    FROM fan_visits LEFT JOIN songs_by_date USING (show_date) LEFT JOIN fan_songs USING (distinct_id, track_slug)
    GROUP BY ALL
)
SELECT distinct_id, show_date, row_number() OVER so_far AS visit_no, songs, new_songs,
    (sum(new_songs) OVER so_far)::BIGINT AS collected
FROM counted
WINDOW so_far AS (PARTITION BY distinct_id ORDER BY show_date)
