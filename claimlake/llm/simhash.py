"""Near-duplicate detection with SimHash, using deletion-variant signatures to find candidates."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.arrays import GOLDEN_RATIO_64, extend_hash
from claimlake.llm.documents import limit_arrow_batch_size, exclude_documents
from claimlake.operators.graph import connected_components
from claimlake.operators.skew import find_hot_keys
from claimlake.runtime import materialize_as_table, get_shuffle_partitions

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4
SKETCH_LONGS = 8

# Text is hashed in chunks that end on word boundaries, each with fewer than 2^16 shingles.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_SKETCH_SEEDS = np.arange(SKETCH_LONGS, dtype=np.uint64) * GOLDEN_RATIO_64
_PAIRS_PER_BATCH = 4096


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the unsigned SimHash of UTF-8 text by strict per-bit majority of its shingle hashes.

    A-Z are lowercased, and words are split on ASCII whitespace. Shingles are joined with spaces,
    weighted by frequency, and hashed with XXH64. Text with fewer than ``shingle_words`` words forms
    a single shingle, and text with no words returns 0.
    """
    bit_counts, num_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
        words = words[len(bits) :]
    if not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """Return each text's ``fingerprint`` as a signed 64-bit integer, treating null as empty."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        unsigned = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(np.array(unsigned, np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def sketch(text: bytes) -> np.ndarray:
    """Compute a SimHash of ``SKETCH_LONGS`` integers, wide enough to estimate text similarity.

    The features are the distinct word bigrams, tokenized as in ``fingerprint``. If two texts share
    a fraction ``s`` of their bigrams, a fraction of about ``acos(s) / pi`` of the bits differs.
    """
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain([b""], words)), np.uint64)
    bigrams = np.unique(extend_hash(hashes[:-1] * GOLDEN_RATIO_64, hashes[1:]))
    bit_counts = np.zeros(SKETCH_LONGS * FINGERPRINT_BITS, np.int64)
    for start in range(0, len(bigrams), _PAIRS_PER_BATCH):
        batch = bigrams[start : start + _PAIRS_PER_BATCH, None]
        wide_hashes = extend_hash(extend_hash(batch, _SKETCH_SEEDS), batch)
        bit_counts += np.unpackbits(wide_hashes.view(np.uint8), axis=1).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(bigrams)).view(np.int64)


def sketch_column(text: Column) -> Column:
    """Return each text's ``sketch``, treating null as empty."""

    @F.arrow_udf("array<long>")
    def simhash_sketch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sketch(text.as_py() or b"") for text in texts], pa.list_(pa.int64())
        )

    return simhash_sketch(text.cast("binary"))


def group_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2, crowd: int = 16
) -> DataFrame:
    """Label each document with its ``fingerprint`` and the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are
    deduplicated before the search, so exact duplicates add no search cost.

    Texts with no words, including nulls, have fingerprint 0 and are linked like any other. Every
    input row produces one output row, including duplicates and rows with a null id. A component
    whose ids are all null gets a null ``component_id``. Other columns are ignored.

    Args:
        docs_df: documents with ``doc_id`` and ``text`` columns.
        shingle_words: the number of words per shingle.
        max_distance: the maximum Hamming distance, from 0 to 4.
        crowd: the bucket size limit; see ``link_fingerprints``. Affects the plan, never the result.

    Returns:
        ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    fingerprint_col = fingerprint_column(F.col("text"), shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = materialize_as_table(
        docs_df.select(F.col("doc_id").cast("long"), fingerprint_col)
    )
    deduped_df = materialize_as_table(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    edges_df = link_fingerprints(deduped_df.select("fingerprint"), max_distance, crowd)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    by_component = components_df.join(deduped_df, "fingerprint").groupBy("component")
    min_ids_df = materialize_as_table(
        by_component.agg(F.min("first").alias("smallest"))
    )
    groups_df = deduped_df.join(
        components_df.join(min_ids_df, "component"), "fingerprint", "left"
    )
    labels_df = groups_df.select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    labelled_df = fingerprints_df.join(materialize_as_table(labels_df), "fingerprint")
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return labelled_df.select("doc_id", hex_fingerprint, "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the rows that have their group's minimum id or a null id, preserving all columns."""
    groups_df = group_near_duplicates(docs_df, shingle_words, max_distance)
    return exclude_documents(docs_df, groups_df.filter("doc_id != component_id"))


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2, crowd: int = 16
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges that connect all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must be unique on ``fingerprint``. When split into ``max_distance // 2 + 1``
    segments, two matching fingerprints have a segment that differs in at most one bit, so they
    share a variant of that segment with one bit masked out. An equi-join on the variant produces
    candidate pairs, which are verified against the full fingerprints.

    A variant leaves one half of its segment intact, so that half serves as a blocking key. Each
    fingerprint is shuffled once per half and only exploded into its 64 variants after the shuffle.

    To handle skew, variants shared by more than ``crowd`` fingerprints skip the self-join, and
    blocks too large for one task skip the repartition. Their fingerprints are linked by
    ``_link_by_midpoints`` instead, which preserves connectivity and runs in linear time.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    masks = _variant_masks(max_distance)
    halves_df = fingerprints_df.select(
        "fingerprint", F.posexplode(_long_array_literal(masks)).alias("half", "intact")
    )
    blocks_df = halves_df.selectExpr(
        "xxhash64(half, fingerprint & intact) AS block", "*"
    )
    is_hot_block = find_hot_keys(blocks_df, ["block"]).is_hot
    variants_df = materialize_as_table(
        _shared_variants(blocks_df.filter(~is_hot_block), masks.values())
    )
    non_hot_df = variants_df.filter(F.col("count") <= crowd).drop("count")
    verified_df = non_hot_df.join(
        non_hot_df.withColumnRenamed("fingerprint", "other"), "variant"
    ).filter(
        f"fingerprint < other AND bit_count(fingerprint ^ other) <= {max_distance}"
    )
    hot_df = variants_df.filter(F.col("count") > crowd).select("fingerprint")
    fallback_df = hot_df.union(
        blocks_df.filter(is_hot_block).select("fingerprint")
    ).distinct()
    return verified_df.drop("variant").union(
        _link_by_midpoints(fallback_df, max_distance)
    )


def _shared_variants(
    blocks: DataFrame, masks_by_half: Iterable[list[int]]
) -> DataFrame:
    """Return ``variant``, ``fingerprint`` and ``count`` for variants shared by multiple fingerprints."""
    # Set the partition count explicitly: Spark cannot foresee the explode's fan-out when sizing tasks.
    partitioned_df = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )
    masks = F.array(*map(_long_array_literal, masks_by_half))[F.col("half")]
    variants_df = partitioned_df.withColumn("mask", F.explode(masks)).selectExpr(
        "block", "xxhash64(mask, fingerprint & mask) AS variant", "fingerprint"
    )
    bucket_size = F.count("*").over(Window.partitionBy("variant", "block"))
    return (
        variants_df.withColumn("count", bucket_size).filter("count > 1").drop("block")
    )


def _link_by_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the minimum fingerprint near each of its possible midpoints.

    This is a meet-in-the-middle search: two fingerprints are within ``max_distance`` bits if and
    only if their Hamming balls intersect, where the two radii split that distance in half.
    """

    def explode_hamming_ball(radius: int) -> DataFrame:
        flip_masks = (
            sum(1 << bit for bit in bits)
            for num_bits in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), num_bits)
        )
        exploded_df = fingerprints_df.select(
            "*", F.explode(_long_array_literal(flip_masks)).alias("flip")
        )
        return exploded_df.selectExpr("fingerprint ^ flip AS point", "fingerprint")

    half_distance = max_distance // 2
    min_by_point_df = (
        explode_hamming_ball(half_distance)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    matched_df = explode_hamming_ball(max_distance - half_distance).join(
        min_by_point_df.hint("shuffle_hash"), "point"
    )
    return matched_df.filter("fingerprint != other").drop("point")


def _variant_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each half-segment mask to the segment masks that clear one bit of the other half."""
    num_segments = max_distance // 2 + 1
    masks = {}
    for start, stop in pairwise(
        FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
    ):
        segment_mask, mid = (1 << stop) - (1 << start), (start + stop) // 2
        for other_half in (range(start, mid), range(mid, stop)):
            masks[segment_mask - sum(1 << bit for bit in other_half)] = [
                segment_mask - (1 << bit) for bit in other_half
            ]
    return masks


def _long_array_literal(unsigned: Iterable[int]) -> Column:
    signed = np.fromiter(unsigned, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed.tolist())})")
