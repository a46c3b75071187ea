-- The year, if there is one, that holds more than half of a fan's active days.
CREATE VIEW peak_years AS
SELECT distinct_id, activity.show_year, activity.dates
FROM activity JOIN fan_totals USING (distinct_id)
WHERE 2 * activity.dates > fan_totals.dates;
