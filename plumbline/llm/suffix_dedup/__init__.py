"""Exact deduplication of long repeated substrings using suffix sorting."""
