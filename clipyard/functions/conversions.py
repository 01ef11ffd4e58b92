"""Parse string fields from API responses into counters, timestamps and durations.

Malformed input returns null. Results do not depend on the session's ANSI mode or time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    try_add,
    try_multiply,
    when,
)

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_TIMESTAMP_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)

# ISO 8601 duration pattern, and seconds per unit of its groups: days, hours, minutes and seconds.
_DURATION_PATTERN = r"^P(?:\d+Y)?(?:\d+M)?(?:(\d+)D)?T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?"
_GROUP_SECONDS = {1: 86400, 2: 3600, 3: 60, 4: 1}
_DAYS_GROUP = 1


def to_counter(text: Column) -> Column:
    """Parse a signed 64-bit integer, allowing leading and trailing spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_clock_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as ``timestamp_ntz``. Any zone offset is dropped, not applied."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_seconds(text: Column, include_days: bool = False) -> Column:
    """Convert an ISO 8601 duration to seconds, or null if it has no time part or overflows bigint.

    Years and months are always ignored. Days count only with ``include_days``, because stored
    durations exclude them. Parsing stops at the first non-matching component: ``PT1M1.5S`` is 60.
    """

    def extract_component(group: int) -> Column:
        digits = regexp_extract(text, _DURATION_PATTERN, group)
        return concat(lit("0"), digits).try_cast("bigint")

    component_seconds = [
        try_multiply(extract_component(group), lit(seconds))
        for group, seconds in _GROUP_SECONDS.items()
        if include_days or group != _DAYS_GROUP
    ]
    return when(text.rlike(_DURATION_PATTERN), reduce(try_add, component_seconds))
