"""Report operators: each one is a DataFrame -> DataFrame step."""
