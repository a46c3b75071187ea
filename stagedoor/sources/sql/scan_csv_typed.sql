-- uses: csv_records
SELECT * REPLACE (read_time(review.posted_at) AS posted_at, read_number(review.score) AS score,
    read_date(review.showdate) AS showdate)
FROM (
    SELECT fields[1] AS reviewid, fields[2] AS uid, fields[3] AS username, fields[4] AS review_text,
        fields[5] AS posted_at,
        fields[6] AS score, fields[7] AS showid, fields[8] AS showdate, fields[14] AS city, fields[16] AS country
    FROM csv_records
    WHERE file_name = 'reviews.csv' AND line_no <> 1
) review
