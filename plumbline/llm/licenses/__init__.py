"""Detect license texts and notices in documents."""
