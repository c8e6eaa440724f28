"""Exact Jaccard similarity join on word shingles, using pigeonhole filtering over segments."""
