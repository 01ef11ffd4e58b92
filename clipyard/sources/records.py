"""Parse response bodies using their declared schemas and flatten them into typed, validated rows.

Landed files mix responses from all endpoints, so scanning for one endpoint reads every body. These
functions therefore process several endpoints in a single scan and return the union of their
columns, with nulls for columns that do not apply to a row's endpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from functools import cache, reduce
from operator import getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    flatten,
    from_json,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from clipyard.functions.strict_json import parse_object
from clipyard.operators.lineage import with_columns_computed_once
from clipyard.operators.ranking import last_per_group
from clipyard.sources.endpoints import ENDPOINTS, Endpoint, Field
from clipyard.sources.responses import REQUEST, is_from_endpoint, succeeded

# Sort columns that order items by when they were fetched.
FETCH_ORDER_TYPES = {
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    "item_no": "int",
}
FETCH_ORDER = tuple(FETCH_ORDER_TYPES)

ItemLimits = Mapping[Endpoint, int]


def read_items(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    limits: ItemLimits | None = None,
) -> DataFrame:
    """Explode responses from ``endpoints`` into one row per item, truncating each to ``limits``.

    ``item`` holds each field's raw text under its column name. ``item_no`` is 1-based, and
    ``item_count`` is the array length before truncation, or null if the array is missing.

    A response without items produces one row with a null ``item_no``. Failed or unparseable
    responses retain their ``body`` and set ``failure`` to ``http_error`` or ``bad_json``. A body is
    parseable if it is one complete JSON object whose objects, arrays and scalars match the schema.
    """
    filtered = responses.filter(is_from_endpoint(*endpoints))
    pages = with_columns_computed_once(
        filtered, {"page": _parse_page(tuple(endpoints))}
    )
    is_unparseable = col("page").isNull()
    items = col("page.items")
    item_slices = {
        e: F.slice(items, 1, n) for e, n in (limits or {}).items() if e in endpoints
    }
    limited_items = coalesce(by_endpoint(item_slices), items) if item_slices else items
    projected = pages.select(
        *REQUEST,
        "response_id",
        "fetched_at",
        when(~succeeded(), "http_error")
        .when(is_unparseable, "bad_json")
        .alias("failure"),
        when(is_unparseable, col("body")).alias("body"),
        "page.next_token",
        array_size(items).alias("item_count"),
        limited_items.alias("items"),
    )
    exploded = projected.select(
        "*", posexplode_outer("items").alias("position", "item")
    )
    return exploded.withColumn("item_no", col("position") + 1).drop("items", "position")


def read_records(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    limits: ItemLimits | None = None,
) -> DataFrame:
    """Convert the output of ``read_items`` to the target tables' typed columns and validate it.

    ``valid`` marks items that can be stored. For invalid items, ``faults`` lists each failing
    ``column_name`` and its ``problem``. ``payload`` holds the text of an invalid item or body.
    """
    checked, derived = _record_columns(tuple(endpoints))
    typed = with_columns_computed_once(
        read_items(responses, endpoints, limits), checked
    )
    return typed.withColumns(derived).drop("item", "body")


def extract_referenced_ids(endpoint: Endpoint, columns: Collection[str]) -> Column:
    """Extract ``(column, id)`` structs from a body's items, leniently parsing only ``columns``."""
    fields = tuple(field for field in endpoint.fields if field.column in columns)

    def extract_item_ids(item: Column) -> Column:
        pairs = [
            (lit(f.column).alias("column"), _get_nested_field(item, f).alias("id"))
            for f in fields
        ]
        return array(*[struct(*pair) for pair in pairs])

    items = from_json("body", replace(endpoint, fields=fields).body_ddl())["items"]
    return flatten(transform(items, extract_item_ids))


def get_latest_valid_records(records: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the most recently fetched valid record for each key of the endpoint's table."""
    table = endpoint.table
    return last_per_group(records.filter("valid"), table.key, FETCH_ORDER).select(
        *table.columns
    )


def page_rows(records: DataFrame) -> DataFrame:
    """Keep one record per response, for reading page-level columns."""
    return records.filter("item_no IS NULL OR item_no = 1")


def rejected_records(records: DataFrame) -> DataFrame:
    """Build quarantine rows for failed or unparseable responses and invalid items."""
    errors = expr(
        "array_join(transform(faults, f -> f.problem || ':' || f.column_name), ', ')"
    )
    return records.filter("failure IS NOT NULL OR faults IS NOT NULL").select(
        by_endpoint({e: lit(e.table.name) for e in ENDPOINTS}).alias("table_name"),
        "request_id",
        "response_id",
        "item_no",
        coalesce("failure", errors).alias("reason"),
        "payload",
    )


def by_endpoint(values: Mapping[Endpoint, Column]) -> Column:
    """Select the value for the row's endpoint, or null if the endpoint is not in ``values``."""
    return coalesce(
        *[when(is_from_endpoint(endpoint), value) for endpoint, value in values.items()]
    )


@cache
def _parse_page(endpoints: tuple[Endpoint, ...]) -> Column:
    """Parse the body into ``next_token`` and flat ``items`` in a shared schema; null on failure."""
    field_names = list(
        dict.fromkeys(name for e in endpoints for name in e.item_members)
    )
    return when(
        succeeded(),
        by_endpoint({e: _parse_endpoint_page(e, field_names) for e in endpoints}),
    )


def _parse_endpoint_page(endpoint: Endpoint, field_names: Sequence[str]) -> Column:
    body = col("body")
    null_string = lit(None).cast("string")

    def flatten_item(item: Column) -> Column:
        values = {
            field.column: _get_nested_field(item, field) for field in endpoint.fields
        }
        values |= {
            name: when(item[name].isNotNull(), "{}")
            for name in endpoint.required_objects
        }
        return struct(
            *[values.get(name, null_string).alias(name) for name in field_names]
        )

    # Spark reads objects and arrays into string fields as JSON text. The few bodies with a value
    # starting with "{" or "[" are reparsed as variants to distinguish these from real strings.
    all_scalar = parse_object(
        body,
        endpoint.body_ddl("variant"),
        lambda page: ~_has_bracket(page, endpoint, to_json),
    )

    def flatten_page(page: Column) -> Column:
        items = transform(page["items"], flatten_item)
        flattened = struct(
            page["nextPageToken"].alias("next_token"), items.alias("items")
        )
        return when(
            ~_has_bracket(page, endpoint, lambda text: text) | all_scalar, flattened
        )

    return parse_object(body, endpoint.body_ddl(), flatten_page)


def _has_bracket(
    page: Column, endpoint: Endpoint, to_text: Callable[[Column], Column]
) -> Column:
    """Check whether the text of any scalar field in the page starts with ``{`` or ``[``."""

    def starts_with_bracket(value: Column) -> Column:
        return to_text(value).startswith("{") | to_text(value).startswith("[")

    def item_has_bracket(item: Column) -> Column:
        return exists(
            array(*[_get_nested_field(item, field) for field in endpoint.fields]),
            starts_with_bracket,
        )

    return (
        starts_with_bracket(page["nextPageToken"])
        | exists(page["items"], item_has_bracket)
    ).eqNullSafe(True)


def _get_nested_field(item: Column, field: Field) -> Column:
    return reduce(getitem, field.path.split("."), item)


@cache
def _record_columns(
    endpoints: tuple[Endpoint, ...],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build two column mappings: the conversions needed for validation, and all other columns."""
    checked, derived, checks = {}, {}, []
    for endpoint in endpoints:
        matches_endpoint = is_from_endpoint(endpoint)
        for field in endpoint.fields:
            raw_value = col(f"item.{field.column}")
            if field.default is not None:
                raw_value = coalesce(raw_value, lit(field.default))
            value = field.convert(raw_value) if field.convert else raw_value
            if field.malformed:
                checked[field.column] = when(matches_endpoint, value).otherwise(
                    checked.get(field.column)
                )
            else:
                derived[field.column] = value
        checks += [
            (matches_endpoint & expr(condition), error)
            for condition, error in _build_validation_checks(endpoint)
        ]

    is_item = col("item_no").isNotNull()
    is_invalid = is_item & reduce(or_, [failed for failed, _ in checks])
    errors = array_compact(
        array(*[when(failed, expr(error)) for failed, error in checks])
    )
    return checked, derived | {
        "valid": is_item & ~is_invalid,
        "faults": when(is_invalid, errors),
        "payload": when(is_invalid, to_json("item")).otherwise(col("body")),
    }


def _build_validation_checks(endpoint: Endpoint) -> list[tuple[str, str]]:
    """Return SQL for the failure condition and error struct of each validation rule."""
    required = [field.column for field in endpoint.fields if field.default is None]
    conditions = {
        (name, "missing"): f"item.{name} IS NULL"
        for name in (*required, *endpoint.required_objects)
    }
    for name, error_code in [
        (f.column, f.malformed) for f in endpoint.fields if f.malformed
    ]:
        conditions[name, error_code] = f"item.{name} IS NOT NULL AND {name} IS NULL"
    return [
        (condition, f"struct('{name}' AS column_name, '{error_code}' AS problem)")
        for (name, error_code), condition in conditions.items()
    ]
