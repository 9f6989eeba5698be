"""Shared helpers for text operators: reading text and filtering documents without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.operators.dedup import broadcast_if_small
from claimlake.runtime import materialize_as_table

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Each batch is copied several times outside the JVM heap, and Spark does not track that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id (cast to long) and the sanitized text, and cap the Arrow batch size."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col(id_column).cast("long").alias(id_column), sanitize_text())


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``. Rows with a null id are kept."""
    excluded_ids = materialize_as_table(excluded_docs.select("doc_id"))
    return docs.join(
        broadcast_if_small(excluded_ids),
        docs["doc_id"] == excluded_ids["doc_id"],
        "left_anti",
    )
