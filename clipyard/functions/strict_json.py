"""Strict JSON parsing and full-precision serialization, which Spark's defaults do not provide."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}
# Randomized per process so that input data cannot spoof it.
_END_MARKER = f"_end_{secrets.token_hex(8)}"


def parse_object(
    text: Column,
    schema: str = "",
    transform: Callable[[Column], Column] = lambda parsed: parsed,
) -> Column:
    """Parse ``text`` with the DDL ``schema``; return null unless it is exactly one matching object.

    ``transform`` maps the parsed object to the result and can reuse it without re-parsing.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with an end marker, which parses as the second and last element only if the
    text is one complete value.
    """
    element_schema = ", ".join(filter(None, [f"{_END_MARKER} boolean", schema]))
    wrapped = concat(lit('{"parts":['), text, lit(f',{{"{_END_MARKER}":true}}]}}'))
    document = from_json(
        wrapped, f"parts array<struct<{element_schema}>>, _damaged string", _OPTIONS
    )

    def unwrap(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_valid = parsed["_damaged"].isNull() & (array_size(parts) == 2)
        return when(is_valid & get(parts, 1)[_END_MARKER], get(parts, 0))

    objects = F.transform(array(document), unwrap)
    return F.transform(objects, lambda obj: when(obj.isNotNull(), transform(obj)))[0]


def row_as_json(columns: Iterable[str]) -> Column:
    """Serialize columns as a JSON object, keeping the microseconds Spark truncates by default."""
    return to_json(
        struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
