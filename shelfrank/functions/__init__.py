"""Spark SQL expressions and small NumPy helpers that operators call on executors."""
