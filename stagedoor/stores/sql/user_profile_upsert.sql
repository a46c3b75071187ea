-- uses: user_records, fetched_users
WITH updates AS (
    SELECT uid AS distinct_id,
        last(username ORDER BY fetched_at, response_id, record_no) FILTER (username IS NOT NULL) AS new_name,
        last(date_joined ORDER BY fetched_at, response_id, record_no) FILTER (date_joined IS NOT NULL) AS new_created
    FROM fetched_users WHERE uid <> '' GROUP BY uid
)
SELECT distinct_id, coalesce(new_name, stored.name) AS name, coalesce(new_created, stored.created) AS created,
    'since ' || strftime(coalesce(new_created, stored.created), '%Y') AS email,
    CASE WHEN source_rows IS NULL THEN 'inserted'
        WHEN coalesce(new_name, stored.name) IS DISTINCT FROM stored.name
            OR coalesce(new_created, stored.created) IS DISTINCT FROM stored.created THEN 'updated'
        ELSE 'unchanged' END AS action
FROM user_records stored FULL JOIN updates USING (distinct_id)
