"""Data quality checks for the fact table and audits of the raw zone."""
