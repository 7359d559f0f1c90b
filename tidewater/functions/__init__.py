"""Column helpers: value parsing, lookup-response parsing and point-in-polygon tests."""
