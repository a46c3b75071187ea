-- Every record of every usable response, as JSON.
WITH usable AS (
    SELECT * REPLACE (json_object_in(body) AS body) FROM api_responses WHERE status = 200
),
listed AS (
    SELECT *, CASE WHEN feed = 'metadata' THEN [body::JSON] ELSE json_extract(body, '$.data[*]') END AS records
    FROM usable
)
SELECT * FROM (
    SELECT feed, request_key, fetched_at, response_id, generate_subscripts(records, 1) AS record_no,
        unnest(records) AS record
    FROM listed
)
WHERE json_type(record) = 'OBJECT'
