"""Test data, comparison helpers, and Python reference versions of jobs that SQL cannot express."""
