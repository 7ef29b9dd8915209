"""Readers and writers for input tables, CSV directories, versioned outputs and upsert tables."""
