-- uses: fan_visits
WITH entries AS (SELECT DISTINCT read_date(annotations.date) AS annotation_date, message FROM annotations),
happenings AS (
    SELECT show_date AS happened, distinct_id AS visitor, NULL AS newcomer FROM fan_visits
    UNION ALL SELECT min(read_time(date_joined))::DATE, NULL, uid FROM users WHERE uid <> '' GROUP BY uid
)
SELECT annotation_date, message,
    count(visitor) FILTER (happened < annotation_date) AS visits_before,
    count(visitor) FILTER (happened >= annotation_date) AS visits_after,
    count(DISTINCT visitor) FILTER (happened < annotation_date) AS fans_before,
    count(DISTINCT visitor) FILTER (happened >= annotation_date) AS fans_after,
    count(newcomer) FILTER (happened < annotation_date) AS signups_before,
    count(newcomer) FILTER (happened >= annotation_date) AS signups_after
FROM entries LEFT JOIN happenings ON happened BETWEEN annotation_date - 90 AND annotation_date + 89
WHERE annotation_date IS NOT NULL
GROUP BY ALL
