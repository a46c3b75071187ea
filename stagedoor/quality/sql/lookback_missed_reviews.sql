WITH postings AS (
    SELECT read_time(posted_at) AS posted, read_date(showdate) AS night FROM reviews
    WHERE posted IS NOT NULL AND night IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reviewid ORDER BY posted, night) = 1
),
years AS (SELECT year(posted) AS posted_year, list_sort(list(posted::DATE - night)) AS delays FROM postings
    GROUP BY ALL)
SELECT posted_year, len(delays) AS reviews, len([delay FOR delay IN delays IF delay >= 7]) AS missed,
    delays[(len(delays) * 50 + 99) // 100] AS median_delay, delays[(len(delays) * 95 + 99) // 100] AS p95_delay,
    delays[-1] AS max_delay
FROM years
