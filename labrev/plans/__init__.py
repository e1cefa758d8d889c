"""Composed report plans and the named jobs that run them over a folder of tables."""
