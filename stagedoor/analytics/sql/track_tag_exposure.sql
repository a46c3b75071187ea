-- uses: recorded_tracks, fan_visits
WITH tagged AS (
    SELECT DISTINCT date AS show_date, (date, set_name, position, slug) AS track, unnest(tags).name AS tag
    FROM recorded_tracks
)
SELECT tag, year(show_date) AS show_year, count(DISTINCT track) AS tracks, count(distinct_id) AS hearings,
    count(DISTINCT distinct_id) AS fans
FROM tagged LEFT JOIN fan_visits USING (show_date)
WHERE tag <> ''
GROUP BY ALL
