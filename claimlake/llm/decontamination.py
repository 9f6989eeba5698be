"""Detect benchmark contamination in training documents using spaced-seed hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.arrays import (
    GOLDEN_RATIO_64,
    chunk_bounds,
    to_code_points,
    extend_hash,
    map_characters,
    lengths_to_offsets,
    flag_run_starts,
    iter_text_chunks,
)
from claimlake.llm.documents import select_id_and_text, exclude_documents
from claimlake.runtime import materialize_as_table

# A word is a run of letters, marks and digits, or a single character in scripts without spaces.
_WORD_CHARACTER_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]")
_UNSPACED_SCRIPT_PATTERN = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]")
_OUTSIDE, _WITHIN, _ALONE = range(3)

# Keep chunks small enough for the intermediate arrays to fit in the CPU cache.
_HASH_CHUNK_CHARS = 128 << 10
_TEXT_CHUNK_PATTERN = regex.compile(rf".{{1,{_HASH_CHUNK_CHARS}}}\S*", regex.DOTALL)

# The Bloom filter is capped at 2^22 64-bit cells (32 MiB), regardless of benchmark size.
# A seed's top bits select the cell, and the six bits at each shift select one bit within it.
_BLOOM_INDEX_BITS = 22
_BLOOM_SHIFTS = (12, 18, 24, 30, 36)


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    Attributes:
        masks: seed patterns, where ``1`` marks a hashed word and ``0`` an ignored word.
        window: number of consecutive words that must align with a benchmark item.
        substitutions: maximum number of mismatched words allowed in a window.

    Mask sets that could miss an overlap are rejected, so the search is exact.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {start + pos for pos in hashed_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                hashed and hashed.isdisjoint(substituted) for hashed in placements
            ):
                raise ValueError(
                    f"No mask finds a window whose words {substituted} are substituted"
                )

    @property
    def shortest(self) -> int:
        """Length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words by which a window can start before its seed."""
        return self.window - self.shortest


def hashed_positions(mask: str) -> list[int]:
    """Return the positions marked ``1`` in a mask."""
    return [pos for pos, flag in enumerate(mask) if flag == "1"]


DEFAULT_SEEDS = SeedFamily()


def compute_word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero hash per word, and the start offset of each text plus the final end offset.

    Hashing ignores case, punctuation and Unicode compatibility differences.
    """
    chunks_by_text = [
        _TEXT_CHUNK_PATTERN.findall(text) if len(text) > _HASH_CHUNK_CHARS else [text]
        for text in texts
    ]
    all_chunks = [chunk for chunks in chunks_by_text for chunk in chunks]
    bounds = chunk_bounds(
        np.array([len(chunk) for chunk in all_chunks]), _HASH_CHUNK_CHARS
    )
    hashes, counts = map(
        np.concatenate,
        zip(*(_hash_words(all_chunks[start:stop]) for start, stop in bounds)),
    )
    return (
        hashes,
        lengths_to_offsets(counts)[
            lengths_to_offsets(np.array([len(chunks) for chunks in chunks_by_text]))
        ],
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    family: SeedFamily = DEFAULT_SEEDS,
    crowd: int = 16,
) -> DataFrame:
    """Return one row per maximal document span that overlaps the benchmark.

    Both sides are hashed with every mask at every word position. Document seeds are prefiltered
    with a bounded-size Bloom filter and joined to the benchmark seeds, then each hit is verified
    by comparing the surrounding words. Items with identical context around a seed are
    deduplicated first. Texts are never shuffled.

    Items generated from one template share seeds but differ in context, which skews the join.
    Hits on these hot seeds are not joined to every item: ``_verify_hits_by_signature`` verifies
    them exactly, in linear time.

    An item shorter than the window must match in full, with no substitutions. Items shorter than
    the shortest mask never match, nor do null or empty texts on either side. Rows with the same
    id, including null, are reported together. Other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``.
        family: seed masks and match tolerance.
        crowd: skew threshold, the maximum number of items a single hit is joined to. Affects
            only the query plan, not the result.

    Returns:
        ``doc_id``, ``item_id`` (the smallest id the span overlaps), ``first_word`` (zero-based)
        and ``n_words``. Uncontaminated documents and empty inputs produce no rows.
    """
    item_seeds = _extract_seeds(
        select_id_and_text(benchmark, "item_id"), family, None
    ).select(
        "seed",
        "id",
        F.col("around").alias("item_around"),
        F.least("n_words", F.lit(family.window)).cast("int").alias("width"),
    )
    by_context = item_seeds.groupBy("seed", "item_around", "width")
    item_seeds = materialize_as_table(by_context.agg(F.min("id").alias("item_id")))
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    hits = _extract_seeds(select_id_and_text(docs), family, bloom)
    hot_seeds = (
        item_seeds.groupBy("seed").count().filter(F.col("count") > crowd).select("seed")
    )
    if hot_seeds.isEmpty():
        return _merge_windows(_verify_hits(hits.join(item_seeds, "seed"), family))
    hits, hot_seeds = materialize_as_table(hits), materialize_as_table(hot_seeds)
    joined_hits = hits.join(
        materialize_as_table(item_seeds.join(hot_seeds, "seed", "anti")), "seed"
    )
    skewed_inputs = (df.join(hot_seeds, "seed", "semi") for df in (hits, item_seeds))
    windows = _verify_hits(joined_hits, family).unionByName(
        _verify_hits_by_signature(*skewed_inputs, family)
    )
    return _merge_windows(windows)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return the rows of ``docs`` whose id has no benchmark overlap, preserving all columns.

    Rows with a null id cannot be identified by id, so they are keyed by a hash of their text.
    """
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    keyed_docs = docs.select(doc_key.alias("doc_id"), F.struct("*").alias("row"))
    overlaps = find_overlaps(keyed_docs.select("doc_id", "row.text"), benchmark, family)
    return exclude_documents(keyed_docs, overlaps).select("row.*")


def _extract_seeds(
    texts: DataFrame, family: SeedFamily, bloom: Broadcast | None
) -> DataFrame:
    """Return each ``seed`` with its context word hashes (``around``), zero-padded at text bounds."""
    schema = "id long, n_words long, position long, seed long, around array<long>"
    return texts.mapInArrow(partial(_hash_seeds, family, bloom), schema)


def _hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, each a sum of character hashes, and the word count of each text."""
    normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    code_points, offsets = to_code_points(normalized)
    char_class = map_characters(code_points, _classify_character, np.uint8)
    is_word_start = (char_class == _ALONE) | (
        (char_class == _WITHIN) & flag_run_starts(char_class)
    )
    in_word = char_class != _OUTSIDE
    starts = np.flatnonzero(is_word_start[in_word])
    characters = code_points[in_word].astype(np.uint64)
    pos_in_word = np.arange(len(characters)) - np.repeat(
        starts, np.diff(starts, append=len(characters))
    )
    char_hashes = extend_hash(
        extend_hash(pos_in_word.view(np.uint64) << 21, characters), GOLDEN_RATIO_64
    )
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return np.add.reduceat(char_hashes, starts) | 1, counts


def _classify_character(character: str) -> int:
    if _UNSPACED_SCRIPT_PATTERN.match(character):
        return _ALONE
    return _WITHIN if _WORD_CHARACTER_PATTERN.match(character) else _OUTSIDE


def _hash_seeds(
    family: SeedFamily, bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-family.lead, family.window)
    for chunk in iter_text_chunks(batches):
        word_hashes, offsets = compute_word_hashes(chunk["text"].to_pylist())
        for mask_idx, mask in enumerate(family.masks):
            seeds = np.full(
                max(0, len(word_hashes) - len(mask) + 1), mask_idx, np.uint64
            )
            for pos in hashed_positions(mask):
                seeds += word_hashes[pos : pos + len(seeds)]
                seeds *= GOLDEN_RATIO_64
            seed_idx = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(bloom.value, seeds)
            )
            row_idx = np.searchsorted(offsets, seed_idx, "right") - 1
            within_text = seed_idx + len(mask) <= offsets[row_idx + 1]
            seed_idx = seed_idx[within_text]
            row_idx = row_idx[within_text]
            text_start = offsets[row_idx]
            text_end = offsets[row_idx + 1]
            context_idx = seed_idx[:, None] + context_offsets
            context = word_hashes.take(context_idx, mode="clip").view(np.int64)
            context[
                (context_idx < text_start[:, None]) | (context_idx >= text_end[:, None])
            ] = 0
            yield pa.record_batch(
                {
                    "id": chunk.column(0).take(row_idx),
                    "n_words": text_end - text_start,
                    "position": seed_idx - text_start,
                    "seed": seeds[seed_idx].view(np.int64),
                    "around": pa.ListArray.from_arrays(
                        np.arange(len(seed_idx) + 1) * len(context_offsets),
                        context.ravel(),
                    ),
                }
            )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    index_bits = min(_BLOOM_INDEX_BITS, seeds.count().bit_length() + 1)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    cell = F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    nonzero_cells = (
        seeds.groupBy(cell).agg(F.bit_or(F.expr(bits_expr)).alias("bits")).toArrow()
    )
    cells = np.zeros(1 << index_bits, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    bits = cells[(seeds >> (65 - len(cells).bit_length())).view(np.int64)]
    seed_idx = np.arange(len(seeds))
    for shift in _BLOOM_SHIFTS:
        passing = np.flatnonzero(((bits >> ((seeds >> shift) & 63)) & 1).astype(bool))
        seed_idx = seed_idx[passing]
        seeds = seeds[passing]
        bits = bits[passing]
    return seed_idx


def _verify_hits(hits: DataFrame, family: SeedFamily) -> DataFrame:
    """Return the windows around each hit that are within the substitution limit."""
    penalties_expr = f"""zip_with(around, item_around, (a, b) ->
        CASE WHEN a = 0 OR b = 0 THEN {family.window} WHEN a = b THEN 0 ELSE 1 END)"""
    starts_expr = f"""filter(sequence(0, {family.lead}), start ->
        aggregate(slice(penalties, start + 1, width), 0, (total, one) -> total + one)
        <= IF(width < {family.window}, 0, {family.substitutions}))"""
    return (
        hits.withColumn("penalties", F.expr(penalties_expr))
        .select(
            "id",
            "item_id",
            "position",
            "width",
            F.explode(F.expr(starts_expr)).alias("start"),
        )
        .selectExpr(
            "id", "item_id", f"position - {family.lead} + start AS first_word", "width"
        )
    )


def _verify_hits_by_signature(
    hits: DataFrame, item_seeds: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return the same windows as ``_verify_hits``, each with only its smallest item id.

    Two windows are within the substitution limit if and only if they are equal after dropping
    the same few positions from both. Items are deduplicated to one per such signature, so the
    join is many-to-one.
    """
    start = F.explode(F.sequence(F.lit(0), F.lit(family.lead))).alias("start")

    def slice_window(context_col: str) -> Column:
        return F.slice(context_col, F.col("start") + 1, family.window).alias("words")

    by_window = item_seeds.select("*", start).groupBy(
        slice_window("item_around"), "width"
    )
    item_windows = by_window.agg(F.min("item_id").alias("item_id"))
    by_signature = (
        _compute_signatures(item_windows, family)
        .filter("span = width")
        .groupBy("signature")
    )
    item_signatures = materialize_as_table(
        by_signature.agg(F.min("item_id").alias("item_id"))
    )
    first_word = (F.col("position") - family.lead + F.col("start")).alias("first_word")
    windows = (
        hits.select("*", start)
        .select("id", first_word, slice_window("around"))
        .distinct()
    )
    matched = _compute_signatures(windows, family).join(item_signatures, "signature")
    return matched.selectExpr("id", "item_id", "first_word", "span AS width")


def _compute_signatures(windows: DataFrame, family: SeedFamily) -> DataFrame:
    """Emit one ``signature`` per allowed match pattern over the first ``span`` of the ``words``."""
    patterns = [(span, ()) for span in range(family.shortest, family.window)]
    patterns += product(
        [family.window], combinations(range(family.window), family.substitutions)
    )
    patterns_expr = ", ".join(
        f"struct({span} AS span, cast(array({', '.join(map(str, excluded))}) AS array<int>) AS left_out)"
        for span, excluded in patterns
    )
    compared_words_expr = (
        "filter(words, (word, at) -> at < span AND NOT array_contains(left_out, at))"
    )
    return (
        windows.selectExpr("*", f"inline(array({patterns_expr}))")
        .filter("NOT array_contains(slice(words, 1, span), 0L)")
        .withColumn(
            "signature", F.expr(f"xxhash64(span, left_out, {compared_words_expr})")
        )
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("id").orderBy("first_word")
    end = F.col("first_word") + F.col("width")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("gap", F.col("first_word") > prev_max_end)
        .withColumn("stretch", F.count_if("gap").over(window_spec))
        .groupBy("id", "stretch")
        .agg(F.min("item_id"), F.min("first_word"), F.max(end) - F.min("first_word"))
        .drop("stretch")
        .toDF("doc_id", "item_id", "first_word", "n_words")
    )
