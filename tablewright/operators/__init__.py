"""Reusable, table-agnostic DataFrame operations that take their columns as arguments."""
