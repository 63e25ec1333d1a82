"""End-to-end jobs. Each job composes operators and publishes its tables atomically."""
