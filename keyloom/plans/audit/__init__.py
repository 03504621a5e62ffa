"""Data quality checks that span tables from multiple domains."""
