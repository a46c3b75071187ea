"""Persistent tables that are updated incrementally across runs: events, user profiles and reviews."""
