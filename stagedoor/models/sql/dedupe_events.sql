-- uses: all_events
SELECT event, distinct_id, time, performance_id, show_id, venue_id, review_id, username,
    count(*) OVER (PARTITION BY event, distinct_id, time, performance_id) AS copies
FROM all_events
QUALIFY row_number() OVER (
    PARTITION BY event, distinct_id, time, performance_id ORDER BY show_id, venue_id, review_id, username
) = 1
