"""List, read and deliver files in the landing zone, which has one directory of raw files per feed."""

from __future__ import annotations

import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.functions import csv_text
from claimlake.functions.quoting import literal_array
from claimlake.operators.skew import lookup_join
from claimlake.runtime import materialize
from claimlake.sources.files import (
    FILE_COLUMNS,
    content_column,
    copy_files,
    list_feed_files,
    zone_relative_path,
    estimate_task_count,
)
from claimlake.sources.storage import (
    Record,
    flat_map_files,
    open_content,
    register_pickle_by_value,
)

LANDING_ZONE = "landing"
IS_CSV = "endswith(file_path, '.csv')"

# Files in directories are split into blocks of this size so that multiple tasks can read one file.
BLOCK_BYTES_SETTING = "spark.claimlake.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = (
    "file_path string, feed string, landed_at timestamp, size_bytes bigint, "
    "block int, header binary, content binary, head binary"
)
_IN_FEED_FOLDER = f"file_path RLIKE '^{LANDING_ZONE}/[^/]+/'"
_FEED_EXPR = "split_part(file_path, '/', 2) AS feed"
_LINE_END = re.compile(rb"\r\n?|\n")
_LOOKAHEAD_BYTES = 16 << 10


def list_landing_files(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] | None = None,
    arrivals: DataFrame | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Return a snapshot of the files in a landing directory, unaffected by later arrivals.

    Args:
        spark: the Spark session.
        folder: the landing directory, with one subdirectory per feed.
        feeds: the feeds to list; defaults to all.
        arrivals: a delivery log with ``file_path`` and ``landed_at``. It overrides the file
            modification times, which are lost when a directory is copied or restored.
        manifest: the ``file_path`` of each file that the sender reports as delivered. Files
            missing from the directory are still listed, with a null size.
    """
    files = list_feed_files(spark, folder, LANDING_ZONE, feeds)
    if manifest is not None:
        expected_files = (
            manifest.filter(_IN_FEED_FOLDER)
            .selectExpr("file_path", _FEED_EXPR)
            .distinct()
        )
        if feeds is not None:
            expected_files = expected_files.filter(F.col("feed").isin(list(feeds)))
        files = files.join(expected_files, ["file_path", "feed"], "full")
    return materialize(_join_arrival_times(files, arrivals))


def load_packed_landing_files(df: DataFrame) -> DataFrame:
    """Select the landing files from a table of ``file_path``, ``landed_at`` and ``file_content``."""
    return df.filter(_IN_FEED_FOLDER).selectExpr(
        "file_path",
        _FEED_EXPR,
        "landed_at",
        "bigint(length(file_content)) AS size_bytes",
        "file_content",
    )


def read_blocks(files: DataFrame, head_rows: int = 0) -> DataFrame:
    """Read the CSV files in ``files`` as line-aligned blocks, each with its file's header.

    In addition to the file metadata columns, each row has:

    * ``block``: the block index within the file. Every file has a block 0.
    * ``header``: the file's first line, or null if it is missing or not valid UTF-8.
    * ``lines``: the block's raw data lines, excluding the header and line terminators.
    * ``is_utf8``: whether the whole block is valid UTF-8.
    * ``head``: in block 0, the file's leading data lines, including at least ``head_rows`` valid
      ones, or all lines if there are fewer.

    A file that was deleted or changed size after it was listed has no header, no lines and a
    null size. Any other storage error fails the task so that Spark retries it.

    Each block carries its header, so no shuffle or join is needed to attach it to the lines.
    Spark's text source does not support this, and it also drops empty files and byte-order marks.
    """
    raw = _read_raw_blocks(files, head_rows).selectExpr(
        "*", "is_valid_utf8(string(content)) AS is_utf8"
    )
    blocks = _split_lines(raw.withColumnRenamed("content", "lines"), "lines", "is_utf8")
    if not head_rows:
        return blocks.withColumn("head", F.expr(literal_array([])))
    with_head = _split_lines(blocks, "head", "is_valid_utf8(string(head))")
    return with_head.withColumn(
        "head", F.expr("IF(block = 0, coalesce(head, lines), array())")
    )


def read_header_lines(files: DataFrame) -> DataFrame:
    """Read only the ``header`` of each CSV file, as defined in ``read_blocks``."""
    return _read_raw_blocks(files, headers_only=True).select(*FILE_COLUMNS, "header")


def read_numbered_lines(files: DataFrame, keep: str = "true") -> DataFrame:
    """Return the data lines of readable CSV files, with ``line_number`` from 1 after the header.

    ``keep`` is a SQL predicate on ``line`` that is applied before the lines are shuffled.
    """
    lines = (
        read_blocks(files)
        .filter("header IS NOT NULL")
        .selectExpr(
            "file_path", "feed", "block", "posexplode_outer(lines) AS (position, line)"
        )
        .filter(f"line IS NOT NULL AND ({keep})")
    )
    line_offset_expr = "0"
    if content_column(files) == "location":
        blocks = read_blocks(files.filter(f"size_bytes > {_get_block_bytes(files)}"))
        block_window = Window.partitionBy("file_path").orderBy("block")
        offsets = blocks.selectExpr("file_path", "block", "size(lines) AS size").select(
            "file_path",
            "block",
            (F.sum("size").over(block_window) - F.col("size")).alias("before"),
        )
        # Spark cannot estimate the number of blocks, so prevent a broadcast join.
        lines = lines.join(offsets.hint("shuffle_hash"), ["file_path", "block"], "left")
        line_offset_expr = "coalesce(before, 0)"
    line_number_expr = f"bigint({line_offset_expr}) + position + 1 AS line_number"
    return lines.selectExpr("file_path", line_number_expr, "feed", "line")


def route_files(files: DataFrame, known_feeds: Collection[str]) -> DataFrame:
    """Assign each CSV file a destination path in its feed's flat landing directory.

    Adds ``known_feed``, ``is_csv``, ``target_path`` (derived from the base name) and
    ``name_clashes``, the number of other files with the same target. ``delivery_path`` is the
    collision-free target: a file from a subdirectory is prefixed with a hash of its full path,
    so that it cannot overwrite another file in this or a later delivery.
    """
    folder_expr = f"'{LANDING_ZONE}/' || feed || '/'"
    base_name_expr = "substring_index(file_path, '/', -1)"
    routed = files.withColumns(
        {
            "known_feed": F.col("feed").isin(list(known_feeds)),
            "is_csv": F.expr(IS_CSV),
            "target_path": F.expr(
                f"IF({IS_CSV}, {folder_expr} || {base_name_expr}, NULL)"
            ),
        }
    )
    collision_counts = (
        routed.filter("is_csv")
        .groupBy("target_path")
        .agg(F.expr("count(*) - 1 AS others"))
    )
    # Spark cannot estimate the size of a file listing, so prevent a broadcast join.
    collisions = collision_counts.filter("others > 0").hint("shuffle_hash")
    prefix_expr = "IF(file_path = target_path, '', md5(file_path) || '-')"
    return lookup_join(routed, collisions, ["target_path"], "left").selectExpr(
        "* EXCEPT (others)",
        "IF(is_csv, coalesce(others, 0), NULL) AS name_clashes",
        f"IF(is_csv, {folder_expr} || {prefix_expr} || {base_name_expr}, NULL) AS delivery_path",
    )


def deliver_files(
    spark: SparkSession, source: str, landing_dir: str, feeds: Collection[str]
) -> DataFrame:
    """Copy the CSV files under ``source/FEED/`` to ``landing_dir`` and return their routes."""
    routes = materialize(route_files(list_landing_files(spark, source, feeds), feeds))
    copy_files(
        routes.filter("is_csv"), landing_dir, zone_relative_path("delivery_path")
    )
    return routes


def _join_arrival_times(files: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Override ``landed_at`` for files in the delivery log, which must have one row per path."""
    if arrivals is None:
        return files
    joined = files.join(
        arrivals.selectExpr("file_path", "landed_at AS _at"), "file_path", "left"
    )
    return joined.withColumn("landed_at", F.coalesce("_at", "landed_at")).drop("_at")


def _get_block_bytes(files: DataFrame) -> int:
    return int(
        files.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
    )


def _split_lines(blocks: DataFrame, name: str, is_utf8: str) -> DataFrame:
    """Replace the binary column ``name`` with an array of its data lines."""
    split_blocks = blocks.withColumn(name, F.expr(csv_text.split_lines(name, is_utf8)))
    # Skip the header in block 0 and the empty element left by a trailing line terminator.
    skip_expr = "int(block = 0)"
    count_expr = (
        f"greatest(size({name}) - {skip_expr} - int(element_at({name}, -1) = ''), 0)"
    )
    return split_blocks.withColumn(
        name, F.expr(f"slice({name}, {skip_expr} + 1, {count_expr})")
    )


def _read_raw_blocks(
    files: DataFrame, head_rows: int = 0, headers_only: bool = False
) -> DataFrame:
    csv_files = files.filter(IS_CSV)
    if content_column(files) == "location":
        raw = _read_byte_ranges(csv_files, head_rows, headers_only)
    else:
        raw = csv_files.selectExpr(
            *FILE_COLUMNS,
            "0 AS block",
            f"{csv_text.first_line('file_content')} AS header",
            "coalesce(file_content, X'') AS content",
            "binary(NULL) AS head",
        )
    is_readable = "size_bytes > 0 AND is_valid_utf8(string(header))"
    return raw.withColumn("header", F.expr(f"IF({is_readable}, string(header), NULL)"))


def _read_byte_ranges(
    files: DataFrame, head_rows: int, headers_only: bool
) -> DataFrame:
    block_bytes = _get_block_bytes(files)

    def read_block(block: Record) -> list[Record]:
        size = block["size_bytes"]
        offset = block["block"] * block_bytes
        file = _open_if_unchanged(block)
        if file is None:
            return [{**block, "size_bytes": None, "block": 0, "content": b""}]
        with file:
            header = file.read_at(_find_next_line_start(file, 0, size), 0).rstrip(
                b"\r\n"
            )
            if headers_only:
                return [{**block, "header": header}]
            start = _find_next_line_start(file, offset, size) if offset else 0
            end = _find_next_line_start(file, offset + block_bytes, size)
            content = file.read_at(end - start, start)
            needs_head = head_rows and not offset and end < size
            head = _read_head(file, content, head_rows) if needs_head else None
        return [{**block, "header": header, "content": content, "head": head}]

    last_block_expr = (
        "0" if headers_only else f"int(greatest(size_bytes - 1, 0) DIV {block_bytes})"
    )
    blocks = files.selectExpr(
        *FILE_COLUMNS, "location", f"explode(sequence(0, {last_block_expr})) AS block"
    )
    return flat_map_files(
        blocks.repartition(estimate_task_count(files), "file_path", "block"),
        read_block,
        _BLOCK_SCHEMA,
    )


def _open_if_unchanged(file_info: Record) -> pa.NativeFile | None:
    """Open the file, or return None if it is missing or its size differs from the listing."""
    if file_info["size_bytes"] is None:
        return None
    try:
        file = open_content(file_info)
    except FileNotFoundError:
        return None
    if file.size() != file_info["size_bytes"]:
        file.close()
        return None
    return file


def _read_head(file: pa.NativeFile, start: bytes, min_rows: int) -> bytes:
    """Extend the prefix ``start`` to cover the header and ``min_rows`` valid UTF-8 lines, or to EOF."""
    while len(start) < file.size():
        if (
            sum(
                line == line.decode(errors="ignore").encode()
                for line in start.splitlines()
            )
            > min_rows
        ):
            break
        start = file.read_at(
            _find_next_line_start(file, 2 * len(start), file.size()), 0
        )
    return start


def _find_next_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the position after the first line terminator at or beyond ``offset``, or EOF."""
    for start in range(offset, size, _LOOKAHEAD_BYTES):
        # Read one extra byte so that a CRLF spanning the chunk boundary is matched in full.
        match = _LINE_END.search(
            file.read_at(min(_LOOKAHEAD_BYTES + 1, size - start), start)
        )
        if match and match.start() < _LOOKAHEAD_BYTES:
            return start + match.end()
    return size


register_pickle_by_value(__name__)
