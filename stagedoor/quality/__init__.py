"""Data quality audits for feed issues that drop, duplicate or merge events and profiles."""
