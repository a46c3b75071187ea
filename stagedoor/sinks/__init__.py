"""Sinks that write tables as size-capped files or JSON Lines."""
