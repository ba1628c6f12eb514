"""Structured Streaming forms of the file-driven feed jobs."""
