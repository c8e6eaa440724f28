"""Pattern matching and format extraction for string values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in named formats, as Java regular expressions over ASCII.
KNOWN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "uuid": r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "url": r"https?://\S+",
}


def anchor_pattern(pattern: str) -> str:
    """Anchor a named pattern or regex to the entire string, including any trailing newline."""
    return rf"\A(?:{KNOWN_PATTERNS.get(pattern, pattern)})\z"


def violates_pattern(text: Column, pattern: str) -> Column:
    """Flag strings that do not match the pattern. Null and empty strings are checked separately."""
    return (text != "") & ~text.rlike(anchor_pattern(pattern))


def shape(text: Column) -> Column:
    """Replace each run of ASCII letters with ``a`` and each run of digits with ``9``."""
    return F.regexp_replace(F.regexp_replace(text, "[A-Za-z]+", "a"), "[0-9]+", "9")
