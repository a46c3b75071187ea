-- uses: fan_seats
-- Every two fans with at least five shows in common, in both directions.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY distinct_id) AS shows FROM fan_seats QUALIFY shows >= 5)
SELECT own.distinct_id AS fan_a, other.distinct_id AS fan_b, count(*) AS shared,
    own.shows + other.shows - count(*) AS either
FROM sized own JOIN sized other ON own.show_id = other.show_id AND own.distinct_id <> other.distinct_id
GROUP BY fan_a, fan_b, own.shows, other.shows
HAVING shared >= 5
