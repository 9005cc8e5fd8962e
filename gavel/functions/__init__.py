"""Column expressions: text parsing, calendar parts and the holiday rule."""
