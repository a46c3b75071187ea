"""Feed readers for stored tables, raw HTTP responses, live requests and landed JSON or CSV files."""
