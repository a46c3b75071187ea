-- uses: fan_overlaps
SELECT fan_a, fan_b, shared AS shared_shows, shared / either AS jaccard
FROM fan_overlaps
WHERE fan_a < fan_b AND shared * 10 >= either * 7
