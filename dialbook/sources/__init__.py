"""Readers for source tables and writers for stored tables and published files."""
