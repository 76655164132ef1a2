"""Column expressions: calendar labels, rounding, units, data-quality columns."""
