"""Column expressions: calendar, names, CSV fields."""
