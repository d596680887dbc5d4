"""Column expressions: text cleaning, field parsing, seeded hashes, vectors and times."""
