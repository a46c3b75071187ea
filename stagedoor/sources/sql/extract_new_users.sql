-- uses: fetched_users
SELECT * EXCLUDE (fetched_at) FROM fetched_users WHERE date_joined > TIMESTAMP '2024-12-26'
