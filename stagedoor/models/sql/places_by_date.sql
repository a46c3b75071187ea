SELECT date AS show_date, venue.latitude AS latitude, venue.longitude AS longitude
FROM metadata
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY latitude, longitude) = 1
