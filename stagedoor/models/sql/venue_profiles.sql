SELECT venueid AS distinct_id, venuename AS name, city || ', ' || state AS email, city, country, state AS region
FROM venues
