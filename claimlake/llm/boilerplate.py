"""Detect and remove boilerplate lines that repeat across a host's pages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.documents import limit_arrow_batch_size
from claimlake.llm.simhash import FINGERPRINT_BITS, SKETCH_LONGS, sketch_column
from claimlake.operators.dedup import broadcast_if_small, get_broadcast_limit
from claimlake.runtime import materialize_as_table

_TRIM_CHARS = " \t\r"
_LINE_KEY = ["host_hash", "line_hash"]
# Expected Hamming distance between the sketches of two texts that share 75% of their word bigrams.
_NEAR_DUPLICATE_BITS = round(
    SKETCH_LONGS * FINGERPRINT_BITS * math.acos(0.75) / math.pi
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    ratio: float = 0.01,
    min_pages: int = 3,
    fold_copies: bool = False,
) -> DataFrame:
    """Find lines that occur on more than ``ratio`` of a host's pages and on at least ``min_pages``.

    Hosts and lines are keyed by 64-bit hashes, so no text is shuffled.

    With ``fold_copies``, pages are deduplicated before counting, so a duplicated article is not
    classified as boilerplate. A host's pages with the same words count as one page. Among the pages
    containing a line, near-duplicates of the most representative page (about 75% shared word
    bigrams) also count as one. A template that makes up nearly all of every page it appears on is
    indistinguishable from a duplicated article, so it is not flagged either.

    Returns:
        ``host_hash``, ``line_hash``, ``line_pages`` and ``host_pages``.
    """
    if fold_copies:
        return _find_deduplicated_boilerplate_lines(pages, host, ratio, min_pages)
    keyed_pages = pages.select(_host_hash(host), _split_lines().alias("lines"))
    non_blank_lines = F.filter("lines", lambda line: _trim_line(line) != "")
    line_hash = F.explode(
        F.array_distinct(F.transform(non_blank_lines, _line_hash))
    ).alias("line_hash")
    line_counts = (
        keyed_pages.select("host_hash", line_hash)
        .groupBy("host_hash", "line_hash")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    host_totals = keyed_pages.groupBy("host_hash").agg(F.count("*").alias("host_pages"))
    joined = line_counts.join(materialize_as_table(host_totals), "host_hash")
    return joined.filter(F.col("line_pages") / F.col("host_pages") > ratio)


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str = "source",
    ratio: float = 0.01,
    min_pages: int = 3,
    fold_copies: bool = False,
) -> DataFrame:
    """Remove all occurrences of each host's boilerplate lines from the ``text`` of its pages.

    Lines are split on LF and compared after trimming spaces, tabs and CR. A line counts once per
    page, and a line exactly at the ratio is kept. Blank lines are always kept.

    Every row counts as a page, including duplicates and rows with null or empty text, which is left
    unchanged. With ``fold_copies``, duplicates count once (see ``find_boilerplate_lines``), but all
    rows are returned. Pages with a null host are treated as one host. Other columns pass through
    unless their name collides with an output column. Empty input produces empty output.

    The number of boilerplate lines per host is bounded by its mean lines per page divided by
    ``ratio``. The per-host lists are broadcast if their total size is small. Otherwise they use a
    shuffle join, in which Spark splits the skewed partitions of large hosts. The lists are sorted
    and binary searched, so the cost of a page is driven by its own line count.

    Returns:
        The columns of ``pages``, plus ``n_lines`` (before removal) and ``n_lines_removed``.
    """
    by_host = find_boilerplate_lines(
        pages, host, ratio, min_pages, fold_copies
    ).groupBy("host_hash")
    sorted_hashes = F.sort_array(F.collect_list("line_hash")).alias("unwanted")
    boilerplate = materialize_as_table(by_host.agg(sorted_hashes))
    total_size, max_size = boilerplate.agg(
        F.sum(F.size("unwanted")), F.max(F.size("unwanted"))
    ).first()
    if (total_size or 0) <= get_broadcast_limit(pages.sparkSession):
        boilerplate = F.broadcast(boilerplate)
    keyed_pages = pages.select(_host_hash(host), F.struct("*").alias("page"))
    joined = keyed_pages.join(boilerplate, "host_hash", "left").withColumn(
        "lines", _split_lines("page.text")
    )
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(
            "unwanted", max_size or 0, _line_hash(line)
        ),
    )
    # Use a generator so the lines are filtered only once, even if the result is filtered downstream.
    cleaned = joined.withColumn("kept", F.explode(F.array(content_lines)))
    output_columns = {
        "text": F.array_join("kept", "\n"),
        "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
        "n_lines_removed": F.coalesce(
            F.array_size("lines") - F.array_size("kept"), F.lit(0)
        ),
    }
    page_columns = [
        output_columns.pop(name.lower(), F.col("page")[name]).alias(name)
        for name in pages.columns
    ]
    return cleaned.select(
        *page_columns, *(column.alias(name) for name, column in output_columns.items())
    )


def _find_deduplicated_boilerplate_lines(
    pages: DataFrame, host: Column | str, ratio: float, min_pages: int
) -> DataFrame:
    """Find boilerplate lines, counting duplicates once. Pages are compared only for frequent lines."""
    limit_arrow_batch_size(pages.sparkSession)
    non_blank_lines = F.filter(_split_lines(), lambda line: _trim_line(line) != "")
    line_hashes = F.array_distinct(F.transform(non_blank_lines, _line_hash)).alias(
        "lines"
    )
    sketch = sketch_column(F.col("text")).alias("sketch")
    keyed_pages = materialize_as_table(
        pages.select(_host_hash(host), sketch, line_hashes)
    )
    host_pages = F.count_distinct(F.xxhash64("sketch")).alias("host_pages")
    host_totals = materialize_as_table(keyed_pages.groupBy("host_hash").agg(host_pages))

    def filter_frequent(line_counts: DataFrame) -> DataFrame:
        joined = line_counts.filter(F.col("line_pages") >= min_pages).join(
            host_totals, "host_hash"
        )
        return joined.filter(F.col("line_pages") / F.col("host_pages") > ratio)

    page_lines = keyed_pages.select(
        "host_hash", F.explode("lines").alias("line_hash"), "sketch"
    )
    candidates = filter_frequent(
        page_lines.groupBy(_LINE_KEY).agg(F.count("*").alias("line_pages"))
    )
    sketches = materialize_as_table(
        _join_by_line(page_lines, candidates.select(_LINE_KEY)).distinct()
    )
    return filter_frequent(_count_dissimilar_pages(sketches))


def _count_dissimilar_pages(sketches: DataFrame) -> DataFrame:
    """Count ``line_pages`` per line as its representative ``sketch`` plus all dissimilar sketches.

    The representative is the sketch whose first integer is closest to the bitwise majority. The
    majority itself is unsuitable because, for a few unrelated sketches, it is similar to them all.
    """
    majority_sql = " | ".join(
        f"shiftleft(bigint(2 * sum(getbit(sketch[0], {bit})) > count(*)), {bit})"
        for bit in range(FINGERPRINT_BITS)
    )
    centroids = sketches.groupBy(_LINE_KEY).agg(F.expr(majority_sql).alias("centre"))
    nearest = F.min(F.struct(F.expr("bit_count(sketch[0] ^ centre)"), "sketch"))[
        "sketch"
    ]
    representatives = (
        _join_by_line(sketches, centroids)
        .groupBy(_LINE_KEY)
        .agg(nearest.alias("typical"))
    )
    hamming_sql = " + ".join(
        f"bit_count(sketch[{i}] ^ typical[{i}])" for i in range(SKETCH_LONGS)
    )
    line_pages = (1 + F.count_if(F.expr(hamming_sql) > _NEAR_DUPLICATE_BITS)).alias(
        "line_pages"
    )
    return _join_by_line(sketches, representatives).groupBy(_LINE_KEY).agg(line_pages)


def _join_by_line(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(materialize_as_table(lookup_df)), _LINE_KEY)


def _sorted_array_contains(array_col: str, max_size: int, target: Column) -> Column:
    """Binary search a nullable ascending array of at most ``max_size`` elements for ``target``."""
    steps = F.lit([1 << bit for bit in reversed(range(max(max_size, 1).bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(array_col, index + step) <= value, index + step
            ).otherwise(index)

        return F.get(array_col, F.aggregate(steps, F.lit(0), advance)).eqNullSafe(value)

    # Bind the target to a lambda variable so it is evaluated once rather than at every step.
    return F.exists(F.array(target), binary_search)


def _host_hash(host: Column | str) -> Column:
    return F.xxhash64(host).alias("host_hash")


def _split_lines(text_col: str = "text") -> Column:
    return F.split(text_col, "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_trim_line(line))
