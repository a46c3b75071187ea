-- uses: fan_visits
WITH calendar AS (
    SELECT show_date, lag(show_date) OVER (ORDER BY show_date) AS show_before
    FROM (SELECT DISTINCT read_date(showdate) AS show_date FROM shows)
),
marked AS (
    SELECT *, (lag(show_date)
        OVER (PARTITION BY distinct_id ORDER BY show_date) = show_before) IS NOT TRUE AS starts_run
    FROM fan_visits JOIN calendar USING (show_date)
)
SELECT distinct_id, first_date, max(show_date) AS last_date, count(*) AS dates
FROM (SELECT *, max(show_date) FILTER (starts_run) OVER (PARTITION BY distinct_id ORDER BY show_date) AS first_date
    FROM marked)
GROUP BY ALL
HAVING dates >= 2
