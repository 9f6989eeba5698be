"""Synthetic text and DataFrame builders for tests. None of the text is real prose."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "or": "or ol os bre dre fle gos hel ber ö sch".split(),
    "щу": "щу ра ло ве ни да ко ст пр ы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !?",
    "İ ǅ ß 漢字 😀",
    "a\x00b\r\nc\x0bd e",
]


def generate_text(seed: object, num_words: int, lang: str = "ka") -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_words(text: str, replacements: dict[int, str]) -> str:
    """Return ``text`` with the words at the given indices replaced."""
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split())
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that hold their own name as a literal, to test for name collisions."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})
