-- uses: answered_records
WITH dated AS (SELECT showid, showdate, read_date(showdate) AS day FROM shows WHERE day > '1980-01-01'),
wanted AS (
    SELECT feed, if(feed IN ('attendance', 'reviews'), showid, showdate) AS request_key,
        max(day) > '2024-12-26' AS recent
    FROM dated, unnest(['performances', 'metadata', 'attendance', 'reviews']) names(feed)
    GROUP BY ALL
),
answers AS (
    SELECT feed, request_key, day(fetched_at) AS night,
        {'fetched_at': max(fetched_at), 'responses': count(*), 'records': coalesce(sum(records), 0)::BIGINT} AS answer
    FROM api_responses
    LEFT JOIN (SELECT response_id, count(*) AS records FROM answered_records GROUP BY ALL) USING (response_id)
    WHERE (status = 200 AND json_object_in(body) IS NOT NULL OR feed = 'metadata' AND status = 404)
        AND fetched_at::DATE BETWEEN '2025-01-08' AND '2025-01-10'
    GROUP BY feed, request_key, night
),
offered AS (
    SELECT feed, request_key, recent, max(answer) FILTER (night = 8) AS held_1,
        max(answer) FILTER (night = 9) AS offer_2, max(answer) FILTER (night = 10) AS offer_3
    FROM wanted LEFT JOIN answers USING (feed, request_key)
    GROUP BY feed, request_key, recent
),
-- Nothing is held on the first night, and nothing can have expired by the second.
nights AS (
    SELECT *, CASE WHEN held_1 IS NULL THEN 'missing' WHEN recent THEN 'recent' ELSE 'fresh' END AS state_2,
        if(state_2 = 'fresh', held_1, coalesce(offer_2, held_1)) AS held_2
    FROM offered
),
last_night AS (
    SELECT *, CASE WHEN held_2 IS NULL THEN 'missing' WHEN recent THEN 'recent'
        WHEN held_2.fetched_at < '2025-01-09' THEN 'expired' ELSE 'fresh' END AS state_3
    FROM nights
)
SELECT run_date, feed, request_key, state, held.fetched_at, held.responses, held.records
FROM (
    SELECT unnest(['2025-01-08', '2025-01-09', '2025-01-10']::DATE[]) AS run_date, feed, request_key,
        unnest(['missing', state_2, state_3]) AS state,
        unnest([held_1, held_2, if(state_3 = 'fresh', held_2, coalesce(offer_3, held_2))]) AS held
    FROM last_night
)
