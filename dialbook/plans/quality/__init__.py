"""Data quality checks on source tables and reconciliation between reports."""
