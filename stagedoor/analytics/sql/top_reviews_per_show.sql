-- uses: latest_reviews
SELECT showid AS show_id, row_number() OVER (PARTITION BY showid ORDER BY score DESC, posted_at, reviewid) AS place,
    reviewid AS review_id, uid AS distinct_id, score AS rating, posted_at, review_text AS review
FROM latest_reviews
WHERE score IS NOT NULL
QUALIFY place <= 3
