WITH fans AS (SELECT uid, min(read_time(date_joined))::DATE AS joined_on FROM users WHERE uid <> '' GROUP BY uid),
paths AS (
    SELECT fans.uid, joined_on, min(read_date(claim.showdate)) AS first_show, count(reviewid) > 0 AS has_reviewed
    FROM fans
    LEFT JOIN attendance claim ON claim.uid = fans.uid AND read_date(claim.showdate) >= joined_on
    LEFT JOIN reviews ON reviews.uid = claim.uid AND reviews.showid = claim.showid
        AND read_time(posted_at) >= read_date(claim.showdate)
    WHERE joined_on IS NOT NULL
    GROUP BY ALL
)
SELECT year(joined_on) AS join_year, count(*) AS joined, count(first_show) AS attended,
    count(*) FILTER (has_reviewed) AS reviewed,
        sum(first_show - joined_on)::DOUBLE / count(first_show) AS mean_days_to_show
FROM paths
GROUP BY ALL
