"""Column functions: payload parsing, UTC time keys, alert identifiers."""
