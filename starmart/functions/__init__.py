"""Column expressions for dates, localities, measures and CSV fields."""
