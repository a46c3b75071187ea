-- uses: fan_seats
WITH rated AS (SELECT showid AS show_id, reviewid, max(read_number(score)) AS rating FROM reviews GROUP BY ALL),
both_roles AS (SELECT distinct_id, show_id FROM fan_seats INTERSECT SELECT uid, showid FROM reviews),
cards AS (
    SELECT card.show_id, show_date,
        (SELECT count(*) FROM fan_seats WHERE fan_seats.show_id = card.show_id) AS fans,
        count(reviewid) AS reviews, sum(rating)::DOUBLE / count(rating) AS mean_rating,
            median(rating::DOUBLE) AS median_rating,
        (SELECT count(*) FROM both_roles WHERE both_roles.show_id = card.show_id) AS attending_reviewers
    FROM (SELECT showid AS show_id, min(read_date(showdate)) AS show_date FROM shows GROUP BY ALL) card
    LEFT JOIN rated USING (show_id)
    GROUP BY card.show_id, show_date
)
SELECT *, rank() OVER (ORDER BY fans DESC) AS audience_rank FROM cards
