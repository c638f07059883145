"""Column expressions: text, URLs, calendar arithmetic, JSON documents and scorelines."""
