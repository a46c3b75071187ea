"""Storage utilities for Hadoop-compatible file systems: listings, scratch space and atomic commits."""
