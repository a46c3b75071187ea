-- Faulty on purpose, to show what a failure does to a build: activity has no column "minutes".
CREATE VIEW broken AS SELECT distinct_id, show_year, minutes AS dates FROM activity;
