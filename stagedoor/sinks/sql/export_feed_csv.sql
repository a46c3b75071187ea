SELECT nullif(COLUMNS(*), '') FROM reviews
