"""Column expressions: parsers, text helpers, seeded random values and error metrics."""
