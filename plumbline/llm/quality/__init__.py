"""Text quality classification using weak supervision instead of manual labels."""
