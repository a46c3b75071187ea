-- Skipped, because one of the two models that it reads fails.
CREATE VIEW stranded AS
SELECT distinct_id, broken.show_year, fan_totals.dates FROM broken JOIN fan_totals USING (distinct_id);
