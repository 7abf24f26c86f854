"""Column expressions: text, vectors, dates and seeded hashing. All run inside the JVM."""
