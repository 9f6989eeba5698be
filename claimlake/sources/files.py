"""List, repartition and copy files, represented as DataFrames with one row per file.

A file listing has ``file_path`` (``ZONE/FEED/NAME``), ``feed``, ``landed_at`` and
``size_bytes``. The content is either at ``location`` or, for files packed into a Parquet
table, inline in ``file_content``. Every job accepts both forms. A file that is listed but
cannot be opened has a null size.
"""

from __future__ import annotations

import math
import shutil
from collections.abc import Collection, Iterable, Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.sources.paths import qualify_path
from claimlake.sources.storage import (
    CHUNK_BYTES,
    Record,
    StagedFiles,
    iter_folder_entries,
    flat_map_files,
    open_content,
    resolve_filesystem,
    register_pickle_by_value,
)

FILE_COLUMNS = ("file_path", "feed", "landed_at", "size_bytes")

_LISTING_SCHEMA = "file_path string, feed string, landed_at timestamp, size_bytes bigint, location string"
_MAX_TASK_BYTES = 128 << 20
_MIN_TASK_BYTES = 4 << 20
_OPEN_COST_BYTES = 32 << 10


def list_feed_files(
    spark: SparkSession, folder: str, zone: str, feeds: Collection[str] | None = None
) -> DataFrame:
    """Recursively list the files under ``folder/FEED/``, for all feeds or the given ones.

    Unlike Spark's file sources, this includes empty files and names that start with a dot or an
    underscore. Listing runs on the executors: one task per feed lists the top level, then the
    subdirectories are listed in parallel. ``landed_at`` is the file's modification time.
    """
    folder = qualify_path(spark, folder)
    filesystem, root = resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    available_feeds = sorted(
        entry.base_name for entry in entries if entry.type == fs.FileType.Directory
    )
    selected_feeds = [
        feed for feed in available_feeds if feeds is None or feed in feeds
    ]

    def list_entries(relative_dir: str, recursive: bool) -> Iterator[Record]:
        """Yield a directory's files and, if not recursive, its subdirectories with a null size."""
        for name, entry in iter_folder_entries(f"{folder}/{relative_dir}", recursive):
            if entry.is_file or (entry.type == fs.FileType.Directory and not recursive):
                path = f"{relative_dir}/{name}"
                yield {
                    "file_path": f"{zone}/{path}",
                    "feed": path.partition("/")[0],
                    "landed_at": entry.mtime_ns // 1000 if entry.is_file else None,
                    "size_bytes": entry.size if entry.is_file else None,
                    "location": f"{folder}/{path}",
                }

    def expand_entry(entry: Record) -> Iterable[Record]:
        if entry["size_bytes"] is not None:
            return [entry]
        return list_entries(entry["file_path"].partition("/")[2], recursive=True)

    feed_tasks = spark.range(0, len(selected_feeds), 1, len(selected_feeds) or 1)
    top_level = flat_map_files(
        feed_tasks,
        lambda task: list_entries(selected_feeds[task["id"]], False),
        _LISTING_SCHEMA,
    )
    repartitioned = top_level.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return flat_map_files(repartitioned, expand_entry, _LISTING_SCHEMA)


def content_column(files: DataFrame) -> str:
    """Return the name of the column that holds the file content or its location."""
    return "file_content" if "file_content" in files.columns else "location"


def zone_relative_path(path: str = "file_path") -> Column:
    """Strip the leading zone segment from a path column, leaving ``FEED/NAME``."""
    return F.expr(f"substr({path}, instr({path}, '/') + 1)")


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of tasks needed to read the files.

    Spark cannot infer the read cost from a listing's rows, so it is derived from the file sizes.
    """
    cost_bytes = (
        files.selectExpr(f"sum(size_bytes + {_OPEN_COST_BYTES})").first()[0] or 1
    )
    cores = files.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(cost_bytes / _MAX_TASK_BYTES, min(cores, cost_bytes / _MIN_TASK_BYTES))
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing by path. Packed files keep their scan partitioning."""
    if content_column(files) == "file_content":
        return files
    return files.repartition(estimate_task_count(files), "file_path")


def copy_files(files: DataFrame, folder: str, relative_path: Column) -> int:
    """Copy each file byte for byte to ``relative_path`` in ``folder``; return the number copied.

    Files that no longer exist are skipped.
    """
    folder = qualify_path(files.sparkSession, folder)
    filesystem, root = resolve_filesystem(folder)
    filesystem.create_dir(root)

    def copy_file(file: Record) -> Iterator[Record]:
        try:
            source = open_content(file)
        except FileNotFoundError:
            return
        with source, StagedFiles(folder) as staged, staged.create(
            file["target"]
        ) as target:
            shutil.copyfileobj(source, target, CHUNK_BYTES)
        yield {"target": file["target"]}

    files_to_copy = repartition_files(files).select(
        relative_path.alias("target"), content_column(files)
    )
    return flat_map_files(files_to_copy, copy_file, "target string").count()


register_pickle_by_value(__name__)
