"""Time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc``, ``timestampdiff`` and ``date_format`` use the session time zone, which shifts values
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 timestamp: a date, a time with up to six fractional digits, and Z or a UTC offset.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime | None) -> Column:
    iso_string = naive_utc(moment).isoformat() if moment else None
    return F.lit(iso_string).cast("timestamp_ntz")


def epoch_hours(moment: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(moment.cast("date")).cast("bigint") * 24 + F.hour(moment)


def hours_between(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed from start to end; for example, 00:59 to 01:01 is 1."""
    return epoch_hours(end) - epoch_hours(start)


def truncate_to_hour(moment: Column) -> Column:
    return moment.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(moment)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a string like ``2025-03-20T09:32:30.94+02:00`` to UTC, or return null if invalid."""
    is_utc = text.endswith("Z")
    local_time = F.left(
        text, F.length(text) - F.when(is_utc, len("Z")).otherwise(len("+hh:mm"))
    )
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    abs_offset = hours * 60 + minutes
    offset = (
        F.when(is_utc, 0)
        .when(F.substring(text, -6, 1) == "+", abs_offset)
        .otherwise(-abs_offset)
    )
    utc_timestamp = (
        local_time.try_cast("timestamp_ntz") - F.lit(timedelta(minutes=1)) * offset
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), utc_timestamp)
