"""Spark jobs for a telescope archive and for the compute clusters that process it."""

__version__ = "0.1.0"
