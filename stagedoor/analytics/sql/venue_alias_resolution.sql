WITH RECURSIVE links AS (
    SELECT venueid, min(alias)
        FILTER (alias NOT IN ('', '0', venueid) AND alias IN (SELECT venueid FROM venues)) AS onward
    FROM venues GROUP BY venueid
),
walks(venue_id, path, onward) AS (
    SELECT venueid, [venueid], onward FROM links
    UNION ALL
    SELECT venue_id, list_append(path, links.venueid), links.onward
    FROM walks JOIN links ON links.venueid = walks.onward
    WHERE NOT list_contains(path, links.venueid)
),
sites AS (
    SELECT venue_id, if(onward IS NULL, path[-1], list_min(path[list_position(path, onward):])) AS canonical_id,
        (list_position(path, canonical_id) - 1)::BIGINT AS hops
    FROM walks
    WHERE onward IS NULL OR list_contains(path, onward)
),
crowds AS (
    SELECT canonical_id, count(DISTINCT nullif(uid, '')) AS site_fans
    FROM sites LEFT JOIN attendance ON venueid = venue_id GROUP BY ALL
)
SELECT * FROM sites JOIN crowds USING (canonical_id)
