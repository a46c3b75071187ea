-- uses: scan_csv_by_header
SELECT uid, count(*) AS records, count(DISTINCT fans.username) AS usernames, min(fans.username) AS username,
    min(read_time(fans.date_joined)) AS date_joined
FROM scan_csv_by_header fans
WHERE uid <> ''
GROUP BY uid
