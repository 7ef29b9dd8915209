"""Collaborative filtering and content-based recommenders sharing a top-k cosine similarity search."""
