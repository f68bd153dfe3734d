"""Source validation, typed tables of validated records, and post-load data quality checks."""
