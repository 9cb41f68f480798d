"""Column expressions shared by operators: validation, hashing, formatting."""
