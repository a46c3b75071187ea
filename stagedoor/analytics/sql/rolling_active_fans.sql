-- uses: fan_visits
WITH days AS (SELECT show_date, count(*) AS fans FROM fan_visits GROUP BY ALL),
starts AS (SELECT min(show_date) AS started FROM fan_visits GROUP BY distinct_id)
SELECT show_date, fans,
    (SELECT count(*) FROM starts WHERE started = show_date) AS new_fans,
    (SELECT count(DISTINCT distinct_id) FROM fan_visits visit
        WHERE visit.show_date BETWEEN days.show_date - 364 AND days.show_date) AS active_fans,
    (SELECT count(*) FROM starts WHERE started <= show_date) AS total_fans
FROM days
