"""Runnable jobs: each reads a data folder, runs one analysis or maintenance step on
Spark, and returns the result as a DataFrame."""
