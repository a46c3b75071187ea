-- uses: distinct_tracks
WITH claims AS (
    SELECT DISTINCT kind, uid AS distinct_id, read_date(showdate) AS show_date
    FROM (SELECT 'seat' AS kind, uid, showid, showdate FROM attendance UNION ALL SELECT 'review', uid, showid, showdate
        FROM reviews)
    WHERE uid <> '' AND show_date IS NOT NULL AND showid IN (SELECT showid FROM shows)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY show_date ORDER BY position, performance_id) AS nth
    FROM distinct_tracks)
SELECT 'attended show' AS event, distinct_id, show_date::TIMESTAMP AS time, NULL::VARCHAR AS performance_id
FROM claims WHERE kind = 'seat' AND show_date IN (SELECT date FROM metadata)
UNION ALL
SELECT 'heard song', distinct_id, show_date + to_seconds(260 * nth), performance_id
FROM claims JOIN numbered USING (show_date) WHERE kind = 'seat'
UNION ALL
SELECT 'reviewed show', distinct_id, show_date + to_hours(24), NULL FROM claims WHERE kind = 'review'
