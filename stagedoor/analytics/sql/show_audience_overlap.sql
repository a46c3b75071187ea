-- uses: fan_seats
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY show_id) AS audience FROM fan_seats),
shared AS (
    SELECT own.show_id, other.show_id AS other_show_id, own.audience + other.audience AS together,
        count(*) AS shared_fans
    FROM sized own JOIN sized other ON own.distinct_id = other.distinct_id AND own.show_id <> other.show_id
    GROUP BY ALL
)
SELECT show_id, row_number() OVER (PARTITION BY show_id ORDER BY shared_fans DESC, other_show_id) AS place,
    other_show_id, shared_fans, shared_fans / (together - shared_fans) AS jaccard
FROM shared
QUALIFY place <= 5
