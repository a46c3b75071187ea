-- uses: fan_songs
SELECT track_slug, sum(times_heard)::BIGINT AS hearings, count(*) AS listeners FROM fan_songs GROUP BY track_slug
