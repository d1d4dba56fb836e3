"""Column expressions for clinical code parsing, date windows and evaluation metrics."""
