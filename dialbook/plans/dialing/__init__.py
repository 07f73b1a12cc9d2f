"""Dialling reports on contact rates, call sequences and compliance."""
