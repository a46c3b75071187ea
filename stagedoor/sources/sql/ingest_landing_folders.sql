WITH feed_lines AS (
    SELECT *, regexp_extract(file_name, '(?s)^(.*)\.(json|csv)$', 1) AS table_name,
        regexp_extract(file_name, '\.(json|csv)$', 1) AS format, trim(line, ' ') <> '' AS filled,
        json_object_in(line) IS NOT NULL AS is_object
    FROM landing_lines
)
SELECT table_name, format, count(DISTINCT folder) AS files,
    count(*) FILTER (filled AND if(format = 'csv', line_no <> 1, is_object)) AS row_count,
    count(*) FILTER (filled AND format = 'json' AND NOT is_object) AS bad_lines
FROM feed_lines
WHERE format <> ''
GROUP BY table_name, format
