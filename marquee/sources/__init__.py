"""Readers of the source tables, each with a fixed schema."""
