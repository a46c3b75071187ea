-- uses: performance_profiles
SELECT row_number() OVER (ORDER BY show_date DESC, distinct_id, jam_notes, name) AS place, *
FROM (SELECT DISTINCT distinct_id, name, show_date, jam_notes FROM performance_profiles WHERE jam_notes IS NOT NULL)
QUALIFY place <= 10
