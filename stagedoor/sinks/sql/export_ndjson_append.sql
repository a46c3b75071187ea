SELECT reviewid, uid, username, review_text, posted_at, score, showid, showdate, state, 16::BIGINT AS field_count
FROM reviews
