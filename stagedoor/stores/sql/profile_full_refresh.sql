-- uses: fetched_users
WITH stored AS (SELECT DISTINCT uid FROM users WHERE uid <> ''),
listed AS (
    SELECT * FROM fetched_users WHERE uid <> ''
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
)
SELECT coalesce(stored.uid, listed.uid) AS distinct_id,
    CASE WHEN listed.uid IS NULL THEN 'delete' WHEN stored.uid IS NULL THEN 'insert' ELSE 'replace' END AS action,
    username AS name, date_joined AS created, 'since ' || strftime(date_joined, '%Y') AS email
FROM stored FULL JOIN listed ON stored.uid = listed.uid
