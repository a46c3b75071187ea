"""The analytics queries that the events and profiles are designed for, run directly on the feeds."""
