"""Data quality checks for Structured Streaming.

Each ``watch_*`` function takes a streaming DataFrame and a ``StreamRunner``, starts its queries and
returns a ``Monitor``. None uses a watermark, because a data quality check must not drop late data.
Writes are idempotent, so results do not depend on row order, micro-batch boundaries or restarts.
"""
