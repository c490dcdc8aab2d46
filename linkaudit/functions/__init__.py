"""Column expressions: speed arithmetic, flags, classes, dates and hashes."""
