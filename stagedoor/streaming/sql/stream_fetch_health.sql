SELECT feed, window_start, count(*) AS responses, count(*) FILTER (is_good) AS good,
    count(*) FILTER (status = 404) AS not_found,
    count(*) FILTER (status = 429) AS throttled, responses - good - not_found - throttled AS failed
FROM (
    SELECT feed, status, status = 200 AND json_object_in(body) IS NOT NULL AS is_good,
        time_bucket(INTERVAL 5 MINUTES, fetched_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM api_responses
)
GROUP BY feed, window_start
