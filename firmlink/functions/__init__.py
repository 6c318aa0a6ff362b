"""Column expressions: match keys, display formats and text similarity."""
