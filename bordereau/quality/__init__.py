"""Data quality checks for the input tables and landed documents."""
