"""Readers and writers for distance text, dendrogram text and the input tables."""
