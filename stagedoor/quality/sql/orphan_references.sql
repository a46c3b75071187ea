WITH uses AS (
    SELECT 'attendance.uid' AS link, uid AS id, uid IN (SELECT uid FROM users) AS known FROM attendance
    UNION ALL SELECT 'reviews.uid', uid, uid IN (SELECT uid FROM users) FROM reviews
    UNION ALL SELECT 'attendance.showid', showid, showid IN (SELECT showid FROM shows) FROM attendance
    UNION ALL SELECT 'reviews.showid', showid, showid IN (SELECT showid FROM shows) FROM reviews
    UNION ALL SELECT 'notes.showid', showid, showid IN (SELECT showid FROM shows) FROM notes
    UNION ALL SELECT 'attendance.venueid', venueid, venueid IN (SELECT venueid FROM venues) FROM attendance
    UNION ALL SELECT 'shows.venueid', venueid, venueid IN (SELECT venueid FROM venues) FROM shows
    UNION ALL SELECT 'performances.showid', showid, showid IN (SELECT showid FROM shows) FROM performances
    UNION ALL SELECT 'performances.songid', songid, songid IN (SELECT songid FROM songs) FROM performances
)
SELECT names.link, count(uses.link) AS row_count, count(uses.link) FILTER (coalesce(id, '') = '') AS missing,
    count(*) FILTER (id <> '' AND NOT known) AS orphans,
        count(DISTINCT id) FILTER (id <> '' AND NOT known) AS orphan_values
FROM unnest([
    'attendance.uid', 'reviews.uid', 'attendance.showid', 'reviews.showid', 'notes.showid', 'attendance.venueid',
    'shows.venueid', 'performances.showid', 'performances.songid'
]) names(link)
LEFT JOIN uses ON names.link = uses.link
GROUP BY names.link
