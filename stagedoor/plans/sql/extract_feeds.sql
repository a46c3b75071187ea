-- uses: answered_records
WITH dated AS (
    SELECT *, record ->> 'date_joined' AS joined, record ->> 'showdate' AS showdate, record ->> 'showid' AS showid
    FROM answered_records
),
kept_shows AS (SELECT showid, showdate FROM dated WHERE feed = 'shows' AND read_date(showdate) > '1980-01-01'),
kept AS (
    SELECT feed FROM dated
    WHERE CASE WHEN feed = 'users' THEN read_time(joined) > '1980-01-01'
        WHEN feed IN ('shows', 'notes') THEN read_date(showdate) > '1980-01-01'
        WHEN feed IN ('performances', 'metadata') THEN request_key IN (SELECT showdate FROM kept_shows)
        WHEN feed IN ('attendance', 'reviews') THEN request_key IN (SELECT showid FROM kept_shows)
        ELSE true END
)
SELECT names.feed, count(response_id) AS responses,
    count(response_id) FILTER (status IS DISTINCT FROM 200 OR json_object_in(body) IS NULL) AS failed,
    (SELECT count(*) FROM kept WHERE kept.feed = names.feed) AS landed
FROM unnest(['users', 'shows', 'venues', 'songs', 'notes', 'performances', 'metadata', 'reviews',
    'attendance']) names(feed)
LEFT JOIN api_responses USING (feed)
GROUP BY names.feed
