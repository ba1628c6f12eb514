"""Readers for landed tables and raw feed shapes."""
