"""Exact top-k search by inner product over inverted indexes."""
