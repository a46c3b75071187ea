-- uses: all_events
SELECT coalesce(event, 'all') AS event, coalesce(era, 'all') AS era, * EXCLUDE (event, era)
FROM (
    SELECT event, era, count(*) AS events, count(DISTINCT distinct_id) AS fans, min(time) AS first_time,
        max(time) AS last_time
    FROM (SELECT DISTINCT event, distinct_id, time, insert_id, era FROM all_events
        WHERE distinct_id <> '' AND time IS NOT NULL)
    GROUP BY CUBE (event, era)
)
