"""Erase commenters from the comment tables and raw responses, so a reload cannot restore them.

The library never deletes files, so the redacted tables are written to a separate directory. Erased
comments are never written to that directory or to any intermediate result. Once readers have
switched to the new directory, the old tables can be deleted entirely.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    collect_set,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clipyard.functions.json_text import remove_items
from clipyard.model import (
    COMMENT_POLLS,
    COMMENTS,
    ENGLISH_COMMENTS,
    RESPONSES,
    TableSpec,
)
from clipyard.operators.concurrency import run_concurrently
from clipyard.operators.joins import anti_join, semi_join, skew_join, union_all
from clipyard.operators.lineage import materialize
from clipyard.plans.comment_text import campaign_authors
from clipyard.sources.endpoints import COMMENT_THREADS
from clipyard.sources.records import read_items
from clipyard.storage.paths import scratch_path
from clipyard.storage.table import Table
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse

COMMENT_TABLES = (COMMENTS, ENGLISH_COMMENTS)
RESPONSE_TABLES = (RESPONSES, COMMENT_POLLS)


class UnexpectedOutputVersionError(ValueError):
    """Raised when the output contains table versions that this erasure did not write."""


def erase_commenters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    authors: Iterable[str] | None = None,
) -> DataFrame:
    """Copy the comment and response tables to ``output``, excluding comments by ``authors``.

    ``authors`` defaults to the authors of messages flagged by ``comment_campaigns``. Returns the
    ``removed`` and ``remaining`` comment counts for each table and video with at least one removal.
    """
    warehouse = open_warehouse(spark, source)
    if authors is None:
        names = campaign_authors(warehouse)
    else:
        author_array = lit([authors] if isinstance(authors, str) else list(authors))
        names = spark.tvf.explode(author_array.cast("array<string>")).toDF("author")
    return erase(
        warehouse, names, Warehouse(spark, output or scratch_path(spark, "erased"))
    )


def erase(source: Warehouse, authors: DataFrame, output: Warehouse) -> DataFrame:
    """Copy the ``source`` tables to ``output``, excluding comments by ``authors`` (exact match).

    Matching items are removed from every comment response body, regardless of status, page or age;
    other content is preserved. An unparseable comment body could contain such an item, so it is set
    to null. Only ``video_comments`` is required. An interrupted run is safe to retry, but an
    ``output`` with tables written by anything else is rejected, as they could hold data to erase.
    """
    authors = materialize(authors.select("author").dropna().distinct(), "authors")
    (fingerprint,) = authors.select(
        F.hex(zeroifnull(bit_xor(xxhash64("author"))))
    ).first()
    tag = f"erased-{fingerprint}"
    specs = [*COMMENT_TABLES, *RESPONSE_TABLES]
    specs = [spec for spec in specs if spec == COMMENTS or source.table(spec).exists()]
    for table in map(output.table, specs):
        if not all(
            path.endswith(tag) for path in table.paths() + table.superseded_paths()
        ):
            raise UnexpectedOutputVersionError(
                f"{table.folder} has earlier versions. Choose a new folder."
            )

    def redact_table(spec: TableSpec) -> DataFrame:
        copy_fn = _copy_comments if spec in COMMENT_TABLES else _copy_responses
        removed, remaining = copy_fn(
            source.read(spec), authors, output.table(spec), tag
        )
        flagged = removed.select("*", lit(True)).union(
            remaining.select("*", lit(False))
        )
        return (
            flagged.toDF("video_id", "is_gone")
            .groupBy(lit(spec.name).alias("table_name"), "video_id")
            .agg(
                expr("count_if(is_gone) AS removed"),
                expr("count_if(!is_gone) AS remaining"),
            )
        )

    return union_all(run_concurrently(source.spark, redact_table, specs)).filter(
        "removed > 0"
    )


def _copy_comments(
    comments: DataFrame, authors: DataFrame, table: Table, tag: str
) -> tuple[DataFrame, DataFrame]:
    """Write the filtered comments; return the video IDs of removed rows and of rows read back."""
    table.replace(anti_join(comments, authors, "author").select(*comments.columns), tag)
    removed = semi_join(comments, authors, "author")
    return removed.select("video_id"), table.read().select("video_id")


def _copy_responses(
    responses: DataFrame, authors: DataFrame, table: Table, tag: str
) -> tuple[DataFrame, DataFrame]:
    """Write redacted responses; return the video IDs of removed items and of items read back."""
    # Add a body hash to the join key so redactions match even if a response ID is null or reused.
    join_key = struct("response_id", xxhash64("endpoint", "body").alias("content"))
    keyed = responses.withColumn("response_id", join_key)
    flagged_authors = authors.withColumn("is_erased", lit(True))
    items = skew_join(_comment_items(keyed), flagged_authors, "author", "left")
    to_redact = items.filter("is_erased OR failure IS NOT NULL")
    to_redact = materialize(
        to_redact.select("response_id", "request_id", "item_no"), "findings"
    )
    redactions = to_redact.groupBy("response_id").agg(
        collect_set("item_no").alias("erased")
    )
    body = _redact_body(col("body"), col("erased"))
    joined = skew_join(keyed, redactions, "response_id", "left")
    redacted = joined.withColumns(
        {"body": body, "response_id": col("response_id.response_id")}
    )
    table.replace(redacted.select(*responses.columns), tag)
    item_dfs = to_redact, _comment_items(table.read())
    return tuple(df.dropna(subset="item_no").select("request_id") for df in item_dfs)


def _redact_body(body: Column, item_numbers: Column) -> Column:
    """Remove the given items. A null array keeps the body; an empty one (unparseable) nulls it."""
    redacted = remove_items(body, when(array_size(item_numbers) > 0, item_numbers))
    return when(item_numbers.isNull(), body).otherwise(redacted)


def _comment_items(responses: DataFrame) -> DataFrame:
    """Parse the items from all comment response bodies, regardless of HTTP status."""
    items = read_items(responses.withColumn("status", lit(200)), [COMMENT_THREADS])
    return items.select(
        "response_id", "request_id", "item_no", "failure", "item.author"
    )
