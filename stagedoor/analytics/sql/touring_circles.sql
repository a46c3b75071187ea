-- uses: fan_overlaps
WITH RECURSIVE friends AS (SELECT fan_a, fan_b FROM fan_overlaps WHERE shared >= 8 AND shared * 5 >= either * 4),
reach(distinct_id, reached) AS (
    SELECT fan_a, fan_a FROM friends
    UNION SELECT distinct_id, fan_b FROM reach JOIN friends ON fan_a = reached
)
SELECT distinct_id, min(reached) AS circle_id, count(*) AS circle_size,
    (SELECT count(*) FROM friends WHERE fan_a = distinct_id) AS companions
FROM reach
GROUP BY distinct_id
