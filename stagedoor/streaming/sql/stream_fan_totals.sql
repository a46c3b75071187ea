-- uses: fan_visits
SELECT distinct_id, count(*) AS visits, min(show_date) AS first_visit, max(show_date) AS last_visit,
    max(pause) AS longest_break_days
FROM (SELECT *, show_date - lag(show_date) OVER (PARTITION BY distinct_id ORDER BY show_date) AS pause FROM fan_visits)
GROUP BY ALL
