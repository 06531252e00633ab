"""Column expressions: CLF parsing, event time and request fields."""
