WITH days AS (
    SELECT uid, read_date(showdate) AS day FROM attendance UNION SELECT uid, read_date(showdate) FROM reviews
),
activity AS (
    SELECT uid AS distinct_id, year(day) AS show_year, count(*) AS dates FROM days
    WHERE uid <> '' AND day IS NOT NULL
    GROUP BY ALL
),
exported AS (
    SELECT 'activity' AS model, * FROM activity
    UNION ALL SELECT 'fan_totals', distinct_id, max(show_year), sum(dates)::BIGINT FROM activity GROUP BY distinct_id
    UNION ALL SELECT 'peak_years', * FROM activity QUALIFY 2 * dates > sum(dates) OVER (PARTITION BY distinct_id)
)
SELECT *
FROM (
    VALUES ('activity', 'built'), ('broken', 'failed'), ('fan_totals', 'built'), ('stranded', 'skipped'),
        ('stranded_summary', 'skipped'), ('peak_years', 'built')
) outcomes(model, status)
LEFT JOIN exported USING (model)
