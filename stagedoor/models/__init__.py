"""Event and profile models. Each model is a function from typed feeds to a DataFrame.

Models preserve the feeds' data quality issues: duplicate rows fan out in joins and empty ids are kept.
Validation and deduplication are separate downstream steps.
"""
