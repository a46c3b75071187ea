-- A fan's first show; then every tenth. Claims that repeat a date are one visit.
CREATE OR REPLACE VIEW milestone_events AS
WITH histories AS (
    SELECT uid, sort_array(collect_set(showdate)) AS dates FROM attendance WHERE uid != '' GROUP BY uid
)
SELECT uid AS distinct_id, bigint(place + 1) AS visit_no, show_date
FROM histories LATERAL VIEW posexplode(dates) AS place, show_date
WHERE place = 0 OR place % 10 = 9;

SELECT * FROM milestone_events WHERE visit_no > 1 ORDER BY show_date DESC, distinct_id LIMIT 10; -- the latest round numbers
