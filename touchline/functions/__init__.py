"""Column expressions and a few string similarity measures that Spark does not provide."""
