"""Data quality: star schema validation rules, checks on staged and stored rows, and repairs."""
