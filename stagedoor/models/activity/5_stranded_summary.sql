-- Skipped in turn, although it does not read the failed model itself.
CREATE VIEW stranded_summary AS
SELECT distinct_id, max(show_year) AS show_year, sum(dates) AS dates FROM stranded GROUP BY distinct_id;
