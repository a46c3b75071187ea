WITH records AS (
    SELECT file_name[:-6] AS feed, landed_at, json_object_in(line) AS record
    FROM landing_lines
    WHERE ends_with(file_name, '.json')
),
sizes AS (SELECT feed, count(record) AS feed_records FROM records GROUP BY feed)
SELECT feed, entry.key AS field,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type) END AS kind,
    count(*) AS records, feed_records, min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM records JOIN sizes USING (feed), json_each(record) entry
GROUP BY feed, field, kind, feed_records
