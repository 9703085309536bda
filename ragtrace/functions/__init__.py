"""Column expressions shared across the library; see ``ragtrace.functions.columns``."""
