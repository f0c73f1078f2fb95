"""Whole jobs: each reads tables from a folder, runs operators and returns a DataFrame."""
