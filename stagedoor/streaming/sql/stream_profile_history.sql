-- uses: fetched_users
WITH changes AS (
    SELECT *, row_number() OVER sightings AS nth FROM fetched_users
    WHERE uid <> ''
    WINDOW sightings AS (PARTITION BY uid ORDER BY fetched_at, response_id, record_no)
    QUALIFY nth = 1 OR username IS DISTINCT FROM lag(username) OVER sightings
)
SELECT uid AS distinct_id, row_number() OVER versions AS version, username AS name, fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY uid ORDER BY nth)
