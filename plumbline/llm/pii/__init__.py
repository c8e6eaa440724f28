"""Detect and mask PII with weak supervision, using only native Spark expressions."""
