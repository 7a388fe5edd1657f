"""Column expressions: JSON field access, value coercion, dates, labels, returns."""
