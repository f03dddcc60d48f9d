"""Input table schemas and parsers for each feed."""
