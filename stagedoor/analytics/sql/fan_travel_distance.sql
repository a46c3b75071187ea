-- uses: fan_visits, places_by_date
-- partial: the last digits of a distance depend on the order of arithmetic
WITH stops AS (
    SELECT distinct_id, show_date, [
        cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))
    ] AS point
    FROM fan_visits JOIN places_by_date USING (show_date)
),
legs AS (
    SELECT distinct_id, list_distance(point, lag(point) OVER (PARTITION BY distinct_id ORDER BY show_date)) AS chord,
        2 * 6371 * asin(least(chord / 2, 1)) AS km
    FROM stops
)
SELECT distinct_id, count(*) AS legs, sum(km) AS total_km, max(km) AS longest_km FROM legs WHERE chord IS NOT NULL
GROUP BY ALL
