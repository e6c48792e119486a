"""Source audits and star schema data quality checks. Results are returned as DataFrames."""
