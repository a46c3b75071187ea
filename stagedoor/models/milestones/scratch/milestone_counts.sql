-- A draft: files in this folder are not built. Move it to the profiles folder to switch it on.
CREATE OR REPLACE VIEW milestone_counts AS
SELECT visit_no, count(*) AS fans FROM milestone_events GROUP BY visit_no;

SELECT * FROM milestone_counts ORDER BY visit_no LIMIT 10;
