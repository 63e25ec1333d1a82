"""Column-level building blocks, written as Spark SQL expressions."""
