"""Sinks for job results: versioned output directories, datasets and evaluation files."""
