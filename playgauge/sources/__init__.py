"""Readers for tables, raw dumps and JSON Lines, and writers for outputs."""
