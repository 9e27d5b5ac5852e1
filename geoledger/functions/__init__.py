"""Column expressions: text clean-up, parsing, geometry and labels."""
