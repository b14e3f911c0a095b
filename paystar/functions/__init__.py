"""Reusable Column expressions shared by operators and loaders."""
