"""Readers and writers for input tables, CSV files, versioned outputs and synthetic loans."""
