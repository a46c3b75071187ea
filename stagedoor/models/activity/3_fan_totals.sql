-- Each fan's latest active year, and their active days in all years.
CREATE VIEW fan_totals AS
SELECT distinct_id, max(show_year) AS show_year, sum(dates) AS dates FROM activity GROUP BY distinct_id;

-- The view exists, so this changes nothing.
CREATE VIEW IF NOT EXISTS fan_totals AS SELECT * FROM activity WHERE false;
