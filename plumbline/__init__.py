"""Data-quality monitoring on PySpark: profile tables, compare runs, derive and run checks."""

__version__ = "0.1.0"
