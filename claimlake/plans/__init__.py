"""Batch jobs for validation, the bronze, silver and gold layers, quality checks and reports."""
