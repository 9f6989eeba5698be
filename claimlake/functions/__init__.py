"""Column expressions for parsing dates, numbers and CSV, and for deriving patient attributes."""
