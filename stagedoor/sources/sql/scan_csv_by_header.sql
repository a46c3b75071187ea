-- uses: csv_records
SELECT folder, record.line_no, record.fields[list_position(head.fields, 'uid')] AS uid,
    record.fields[list_position(head.fields, 'username')] AS username,
    record.fields[list_position(head.fields, 'date_joined')] AS date_joined
FROM csv_records record
JOIN (SELECT DISTINCT folder, file_name FROM landing_lines WHERE line_no = 1) USING (folder, file_name)
LEFT JOIN (SELECT * FROM csv_records WHERE line_no = 1) head USING (folder, file_name)
WHERE file_name = 'users.csv' AND record.line_no <> 1
