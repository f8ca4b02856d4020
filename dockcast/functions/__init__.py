"""Column expressions: time arithmetic, rounding, encodings and error metrics."""
