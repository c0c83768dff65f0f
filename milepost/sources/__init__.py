"""Readers and writers for input tables, the landing directory, published datasets and stored tables."""
