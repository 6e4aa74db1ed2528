"""Readers for tables and raw delimited text, and writers for results."""
