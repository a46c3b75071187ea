-- uses: latest_reviews, answered_records
WITH fetched_text AS (
    SELECT record ->> 'reviewid' AS reviewid, record ->> 'uid' AS uid, record ->> 'showid' AS showid,
        record ->> 'posted_at' AS posted, record ->> 'score' AS scored, record ->> 'review_text' AS review_text
    FROM answered_records
    WHERE feed = 'reviews'
    QUALIFY row_number() OVER (PARTITION BY reviewid ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
),
fetched AS (
    SELECT reviewid, uid, showid, read_time(posted) AS posted_at, read_number(scored) AS score, review_text
    FROM fetched_text
),
merged AS (SELECT * FROM fetched UNION ALL SELECT * FROM latest_reviews ANTI JOIN fetched USING (reviewid))
SELECT merged.*, CASE WHEN stored.reviewid IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM stored THEN 'updated'
    ELSE 'unchanged' END AS action
FROM merged LEFT JOIN latest_reviews stored ON merged.reviewid = stored.reviewid
WHERE merged.reviewid <> ''
