"""Structured Streaming jobs over append-only file sources.

Each job processes the available input, stops, and returns its output table. When rerun with the
same ``out_dir``, it resumes from its checkpoint without losing or duplicating rows.
"""
