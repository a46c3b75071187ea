WITH visits AS (SELECT DISTINCT uid AS distinct_id, read_date(showdate) AS show_date FROM attendance WHERE uid <> ''),
milestones AS (
    SELECT distinct_id, row_number() OVER (PARTITION BY distinct_id ORDER BY show_date) AS visit_no, show_date
    FROM visits WHERE show_date IS NOT NULL
    QUALIFY visit_no = 1 OR visit_no % 10 = 0
),
exported AS (
    SELECT 'milestone_events' AS model, 'export' AS part, * FROM milestones
    UNION ALL
    SELECT 'milestone_profiles', 'export', * FROM milestones
    QUALIFY visit_no = max(visit_no) OVER (PARTITION BY distinct_id)
)
FROM exported
UNION ALL
SELECT * REPLACE ('preview' AS part) FROM exported WHERE visit_no > 1
QUALIFY row_number() OVER (PARTITION BY model ORDER BY show_date DESC, distinct_id) <= 10
