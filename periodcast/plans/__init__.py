"""Composite jobs (read, transform, write) and the catalogue of named queries."""
