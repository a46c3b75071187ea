-- uses: all_events, user_profiles, show_profiles, performance_profiles
WITH pointers AS (
    SELECT event, 'distinct_id' AS link, distinct_id AS id,
        distinct_id IN (SELECT distinct_id FROM user_profiles) AS known
    FROM all_events
    UNION ALL SELECT event, 'show_id', show_id, show_id IN (SELECT distinct_id FROM show_profiles) FROM all_events
    UNION ALL SELECT event, 'performance_id', performance_id,
        performance_id IN (SELECT distinct_id FROM performance_profiles)
    FROM all_events
),
links(event, link) AS (
    VALUES ('attended show', 'distinct_id'), ('attended show', 'show_id'), ('heard song', 'distinct_id'),
        ('heard song', 'show_id'), ('heard song', 'performance_id'), ('reviewed show', 'distinct_id'),
            ('reviewed show', 'show_id')
)
SELECT links.event, links.link, count(pointers.link) AS events,
    count(pointers.link) FILTER (coalesce(id, '') = '' OR NOT known) AS uncovered,
    count(DISTINCT id) FILTER (id <> '' AND NOT known) AS missing_profiles
FROM links LEFT JOIN pointers ON links.event = pointers.event AND links.link = pointers.link
GROUP BY ALL
