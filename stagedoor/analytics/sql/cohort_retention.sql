-- uses: fan_visits
WITH fans AS (SELECT distinct_id, year(min(show_date)) AS cohort_year FROM fan_visits GROUP BY ALL),
cohorts AS (SELECT cohort_year, count(*) AS cohort_size FROM fans GROUP BY ALL)
SELECT cohort_year, year(show_date) - cohort_year AS years_since, cohort_size, count(DISTINCT distinct_id) AS retained,
    count(DISTINCT distinct_id) / cohort_size AS retention
FROM fan_visits JOIN fans USING (distinct_id) JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, years_since, cohort_size
