-- uses: answered_records
SELECT uid AS distinct_id, showid AS show_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(*) AS times_seen
FROM (SELECT record ->> 'uid' AS uid, record ->> 'showid' AS showid, fetched_at FROM answered_records
    WHERE feed = 'attendance')
ANTI JOIN attendance USING (uid, showid)
WHERE uid <> '' AND showid <> ''
GROUP BY ALL
