"""Column expressions and lightweight page parsers that run inside Spark tasks."""
