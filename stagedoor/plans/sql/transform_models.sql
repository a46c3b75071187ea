-- uses: standard_models, model_rows
-- partial: files depends on how the work is split
SELECT name_filter, model, count(fate) AS row_count, column_count::BIGINT AS column_count,
    count(DISTINCT distinct_id) AS distinct_ids, least(count(fate), 10) AS preview_rows
FROM unnest(['', 'profiles']) filters(name_filter)
JOIN standard_models ON contains(model, name_filter)
LEFT JOIN model_rows USING (model)
GROUP BY name_filter, model, column_count
