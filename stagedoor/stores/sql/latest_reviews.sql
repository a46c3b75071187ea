SELECT * FROM (
    SELECT reviewid, uid, showid, read_time(reviews.posted_at) AS posted_at, read_number(reviews.score) AS score,
        review_text
    FROM reviews
)
QUALIFY row_number() OVER (PARTITION BY reviewid
    ORDER BY posted_at DESC, score DESC, review_text DESC, uid DESC, showid DESC) = 1
