"""Readers for fleet tables and raw input directories, and writers for results."""
