-- On how many different days of each year a fan attended or reviewed a show.
DROP VIEW IF EXISTS activity;

CREATE TABLE fan_days USING parquet AS SELECT uid, showdate FROM attendance;
INSERT INTO fan_days SELECT uid, showdate FROM reviews;

CREATE VIEW activity (distinct_id, show_year, dates) AS
SELECT uid, bigint(year(showdate)), count(DISTINCT showdate)
FROM fan_days
WHERE uid != '' AND showdate IS NOT NULL
GROUP BY uid, bigint(year(showdate));
