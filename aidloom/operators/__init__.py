"""DataFrame transformations that turn nested records into typed, enriched tables."""
