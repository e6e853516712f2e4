"""Validate, audit and render the configuration of a router fleet with Spark."""

__version__ = "0.1.0"
