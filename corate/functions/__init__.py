"""Column expressions. Most are returned as Spark SQL strings so they can be composed."""
