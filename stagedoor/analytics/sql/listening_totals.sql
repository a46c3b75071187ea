-- uses: fan_visits, distinct_tracks
SELECT era, list(total ORDER BY total) AS totals
FROM (
    SELECT distinct_id, era_of(show_date) AS era, coalesce(sum(duration), 0)::BIGINT AS total
    FROM fan_visits JOIN distinct_tracks USING (show_date)
    GROUP BY ALL
)
GROUP BY era
