"""Readers and writers at the edges: table folders, CSV files, messages, keyed tables."""
