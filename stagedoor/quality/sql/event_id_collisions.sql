WITH origins AS (
    SELECT 'attended show' AS event, uid, read_date(showdate) AS show_date, showid, showid AS origin FROM attendance
    WHERE show_date IN (SELECT date FROM metadata)
    UNION ALL SELECT 'reviewed show', uid, read_date(showdate), showid, reviewid FROM reviews
)
SELECT event, uid AS distinct_id, show_date, count(DISTINCT origin) AS sources,
    string_agg(DISTINCT origin, ',' ORDER BY origin) AS source_ids
FROM origins
WHERE uid <> '' AND show_date IS NOT NULL AND showid IN (SELECT showid FROM shows)
GROUP BY ALL
HAVING sources > 1
