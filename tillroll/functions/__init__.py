"""Column expressions: exact decimal division and rounding, text cleaning, calendar helpers, SQL snippets for tests."""
