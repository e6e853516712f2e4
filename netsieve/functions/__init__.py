"""Column expressions. Malformed input yields null or false, never an exception."""
