"""Column expressions: JSON access, lenient casts, seeded random values, times."""
