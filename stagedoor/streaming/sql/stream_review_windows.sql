SELECT showid AS show_id, date_trunc('week', posted)::DATE AS week_start, count(*) AS postings, count(rating) AS rated,
    sum(rating)::DOUBLE / count(rating) AS mean_rating
FROM (SELECT DISTINCT reviewid, showid, read_time(posted_at) AS posted, read_number(score) AS rating FROM reviews)
WHERE posted IS NOT NULL
GROUP BY ALL
