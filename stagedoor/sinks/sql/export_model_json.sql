-- uses: review_events
SELECT * FROM review_events
