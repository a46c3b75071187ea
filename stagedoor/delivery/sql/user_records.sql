-- uses: user_profiles
-- partial: the layout of record is free
SELECT *, count(*) OVER (PARTITION BY distinct_id) AS source_rows
FROM user_profiles
WHERE distinct_id <> ''
QUALIFY row_number() OVER (PARTITION BY distinct_id ORDER BY name, created) = 1
