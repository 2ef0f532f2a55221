"""Data quality checks for ticket fields."""
