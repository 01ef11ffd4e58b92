"""UDFs for profiling and filtering JSON strings with an arbitrary schema.

Spark's built-in functions are unsuitable here: the VARIANT type rejects objects with duplicate keys
and rounds numbers on serialization.
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from typing import NoReturn

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import udf, when

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def count_fields(text: Column) -> Column:
    """Count values by JSON path and type, or return null if ``text`` is not a single JSON object.

    The result is a JSON array of ``path``, ``json_type`` and ``occurrences`` records, and is
    identical for all objects with the same structure. For duplicate keys, the last value is used.
    """
    return _make_arrow_udf(_count_fields)(text)


def remove_items(text: Column, numbers: Column) -> Column:
    """Remove the elements at the 1-based positions ``numbers`` from an object's ``items`` array.

    All other values are preserved verbatim. Returns null if ``numbers`` is null.
    """
    return _make_arrow_udf(_remove_items)(when(numbers.isNotNull(), text), numbers)


def _make_arrow_udf(function: Callable[..., str | None]) -> Callable[..., Column]:
    """Create an Arrow-optimized UDF, pickled by value so executors do not need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return udf(function, "string", useArrow=True)


def _count_fields(text: str | None) -> str | None:
    try:
        document = _make_decoder().decode(text or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    counts, stack = Counter(), [("$", document)]
    while stack:
        path, value = stack.pop()
        counts[path, _TYPE_NAMES[type(value)]] += 1
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return json.dumps(
        [
            {"path": p, "json_type": t, "occurrences": n}
            for (p, t), n in sorted(counts.items())
        ]
    )


def _remove_items(text: str | None, numbers: Collection[int] | None) -> str | None:
    if text is None:
        return None
    elements = _iter_raw_elements(text)
    # Keep only the last of any duplicate keys, so a removed item cannot survive in an earlier one.
    members = {json.loads(key): (key, value) for key, value in zip(elements, elements)}
    key, items = members["items"]
    remaining_items = [
        item
        for position, item in enumerate(_iter_raw_elements(items), 1)
        if position not in numbers
    ]
    members["items"] = key, f"[{','.join(remaining_items)}]"
    return "{" + ",".join(map(":".join, members.values())) + "}"


def _iter_raw_elements(text: str) -> Iterator[str]:
    """Yield the raw text of each array element, or each object key and value, from valid JSON."""
    decoder = _make_decoder()
    end = _SEPARATOR_PATTERN.match(text).end() + 1
    while text[(start := _SEPARATOR_PATTERN.match(text, end).end())] not in "]}":
        _, end = decoder.raw_decode(text, start)
        yield text[start:end]


def _make_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> NoReturn:
        raise ValueError(f"{constant} is no JSON value.")

    return json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
