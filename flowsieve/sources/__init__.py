"""Readers for tables, CSV lines, JSON requests and run files."""
