-- uses: model_rows
-- feeds after: 2024-12-26
SELECT model, distinct_id, time, performance_id, count(*) AS copies FROM model_rows WHERE fate = 'sent' GROUP BY ALL
