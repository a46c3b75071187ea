-- The highest milestone that each fan has reached.
CREATE OR REPLACE VIEW milestone_profiles AS
SELECT distinct_id, max(visit_no) AS visit_no, max_by(show_date, visit_no) AS show_date
FROM milestone_events
GROUP BY distinct_id;

SELECT * FROM milestone_profiles WHERE visit_no > 1 ORDER BY show_date DESC, distinct_id LIMIT 10;
