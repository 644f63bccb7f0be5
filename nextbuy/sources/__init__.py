"""Readers and writers for source tables, CSV interchange files, job outputs and stored tables."""
