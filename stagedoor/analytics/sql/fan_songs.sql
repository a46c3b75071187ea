-- uses: fan_visits, songs_by_date
SELECT distinct_id, track_slug, count(*) AS times_heard, min(show_date) AS first_heard, max(show_date) AS last_heard
FROM fan_visits JOIN songs_by_date USING (show_date)
GROUP BY ALL
