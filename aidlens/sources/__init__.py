"""Readers of the raw tables, typing of facts, dimensions and written tables."""
