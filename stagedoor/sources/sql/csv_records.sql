-- Every CSV row that is not blank, split into its fields.
SELECT folder, file_name, line_no, [
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM landing_lines
WHERE ends_with(file_name, '.csv') AND trim(line, ' ') <> ''
