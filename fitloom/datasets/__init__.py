"""Column definitions and row validation rules for the three datasets."""
