"""Loaders that turn delivered text files and SQL dumps into typed tables."""
