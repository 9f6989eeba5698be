"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.boilerplate import drop_boilerplate
from claimlake.llm.decontamination import find_overlaps
from claimlake.llm.neighbours import build_index, search
from claimlake.llm.packing import pack_documents
from claimlake.llm.quality import score_quality, train_quality_model
from claimlake.llm.repeats import remove_repeated_substrings
from claimlake.llm.simhash import group_near_duplicates
from claimlake.llm.tokenizer import Vocabulary
from claimlake.llm.web_archive import archive_pages, base32_sha1, read_pages
from claimlake.runtime import new_scratch_path
from claimlake.sources.tables import read_table

# DuckDB SQL equivalent of ``texts_without_boilerplate``.
TEXTS_WITHOUT_BOILERPLATE_SQL = (
    Path(__file__)
    .with_name("sql")
    .joinpath("texts_without_boilerplate.sql")
    .read_text("utf-8")
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences with capacities of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), Vocabulary.load())


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document spans that match a benchmark item exactly or approximately."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance 2."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words=3, max_distance=2)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in over 1% of the documents from the same source."""
    docs = read_table(spark, data_dir, "documents")
    return drop_boilerplate(docs.select("doc_id", "source", "text"), host="source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one of five folds held out, and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = train_quality_model(docs, labels.filter(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors, max_k=5), vectors.filter("vec_id % 50 = 0"), k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC, read them back, and return the metadata of each record."""
    archive_dir = new_scratch_path(spark, "web_archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    size = F.length("payload").cast("long").alias("payload_bytes")
    pages = read_pages(
        spark, archive_dir, size, base32_sha1("payload").alias("payload_digest")
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated anywhere in the corpus, and summarize each document."""
    cleaned = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
