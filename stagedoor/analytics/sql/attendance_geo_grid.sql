-- uses: fan_visits, places_by_date
SELECT era_of(show_date) AS era, floor(latitude)::BIGINT AS lat_cell, floor(longitude)::BIGINT AS lon_cell,
    count(*) AS visits, count(DISTINCT distinct_id) AS fans, count(DISTINCT show_date) AS dates
FROM fan_visits LEFT JOIN places_by_date USING (show_date)
GROUP BY ALL
