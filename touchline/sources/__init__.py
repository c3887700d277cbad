"""Readers for input tables, files and stored HTML pages, and writers for job output tables."""
