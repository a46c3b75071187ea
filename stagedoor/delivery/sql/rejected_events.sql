-- uses: all_events
SELECT event, distinct_id, time, show_id, performance_id, review_id,
    CASE WHEN coalesce(distinct_id, '') = '' THEN 'no_id' WHEN time IS NULL THEN 'no_time'
        WHEN time < '2000-01-01 05:00:00' THEN 'too_early' END AS reason
FROM all_events
WHERE reason IS NOT NULL
