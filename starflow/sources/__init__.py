"""Readers for feed files, feed tables and stored star schema tables."""
