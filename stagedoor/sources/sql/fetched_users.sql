-- uses: answered_records
SELECT * REPLACE (read_time(date_joined) AS date_joined)
FROM (
    SELECT fetched_at, response_id, record_no, record ->> 'uid' AS uid, record ->> 'username' AS username,
        record ->> 'date_joined' AS date_joined
    FROM answered_records
    WHERE feed = 'users'
)
