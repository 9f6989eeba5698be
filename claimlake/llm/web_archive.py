"""Archive web pages as WARC with payload deduplication, and read them back."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.warc_source import read_warc, write_warc
from claimlake.operators.dedup import broadcast_if_small
from claimlake.runtime import materialize_as_table

PAGE_ID_HEADER = "Page-ID"
# The WARC 1.1 profile URI for a revisit record with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Spark's conv() emits base32hex digits, which are translated to the RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column | str) -> Column:
    """Return the SHA-1 of a binary column in uppercase base32, as used in WARC digests."""
    hex_digest = F.sha1(payload)
    chunks = (
        F.conv(F.substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks)),
        _BASE32HEX_ALPHABET,
        _BASE32_ALPHABET,
    )


def archive_pages(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per row, with the page's UTF-8 encoded HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is
    written as a ``response``, and its duplicates as ``revisit`` records that refer to it.
    Duplicates are detected by digest alone. The table of duplicate digests is broadcast if it is
    small, which avoids shuffling the pages.

    Null HTML is written as an empty payload, and a null URL or ID omits that header. Null IDs sort
    first. Rows tied for the largest ID are all written as responses. Other columns are ignored,
    and empty input produces an empty directory.

    Args:
        pages_df: Pages with ``page_id``, ``url`` and ``html`` columns.
        archive_dir: Directory to append the archives to.
        min_revisit_bytes: Payloads below this size are never deduplicated.
        fetched_at: Timestamp of the records. Defaults to the current time.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"), "url", payload
    ).withColumn("digest", base32_sha1("payload"))
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = hashed_df.join(
        broadcast_if_small(materialize_as_table(duplicates_df)), "digest", "left"
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers = F.create_map(
        *(F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")),
        *(F.lit("WARC-Profile"), F.when(is_revisit, REVISIT_PROFILE)),
    )
    records_df = joined_df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id", warc_date).alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id("original", warc_date)).alias("refers_to"),
        headers.alias("headers"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records_df, archive_dir)


def read_pages(
    spark: SparkSession, archive_dir: str, *payload_exprs: Column
) -> DataFrame:
    """Read all archived pages, resolving each revisit to the payload of its referenced response.

    Args:
        spark: The Spark session.
        archive_dir: Directory written by ``archive_pages``.
        payload_exprs: Aliased expressions over ``payload``. They are evaluated once per response,
            and only their results are shuffled. Defaults to the payload itself.

    Returns:
        A DataFrame with ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page
        ID, for revisits) and the ``payload_exprs`` columns. ``refers_to`` and the ``payload_exprs``
        columns are null for a revisit whose response is not in the directory.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    page_columns = [page_id, F.col("target_uri").alias("url"), "record_type"]

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        records_df = read_warc(
            spark, archive_dir, ["record_type", "target_uri", "headers", *columns]
        )
        return records_df.filter(F.col("record_type") == record_type)

    raw_responses_df = read_by_type("response", "record_id", "payload")
    payload_columns = payload_exprs or ["payload"]
    responses_df = materialize_as_table(
        raw_responses_df.select("record_id", *page_columns, *payload_columns)
    )
    originals_df = responses_df.drop("url", "record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    originals_df = materialize_as_table(originals_df.dropDuplicates(["record_id"]))
    revisits_df = read_by_type("revisit", "refers_to").select(
        F.col("refers_to").alias("record_id"), *page_columns
    )
    resolved_df = revisits_df.join(originals_df, "record_id", "left")
    return resolved_df.unionByName(responses_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id(page_id_column: str, warc_date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries and revisits get the same ID."""
    name_hash = F.md5(F.concat_ws(" ", F.lit(warc_date), page_id_column, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
