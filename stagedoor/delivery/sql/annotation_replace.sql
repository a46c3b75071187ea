SELECT message, context, annotations.date AS date_text, read_date(annotations.date) AS annotation_date,
    if(annotation_date IS NULL, 'rejected', 'loaded') AS status
FROM annotations
