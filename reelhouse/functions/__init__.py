"""Column expressions for cleaning raw listing text."""
