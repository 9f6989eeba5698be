"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm.boilerplate import drop_boilerplate
from claimlake.llm.decontamination import decontaminate
from claimlake.llm.language import drop_rejected, train_identifier
from claimlake.llm.packing import pack_documents
from claimlake.llm.simhash import drop_near_duplicates
from claimlake.llm.tokenizer import Vocabulary
from claimlake.runtime import materialize_as_table
from claimlake.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts with no letters are also dropped. A missing or incorrect label does not cause a document
    to be dropped. If no document is labelled, there is no training data and every text containing
    a letter is kept.
    """
    language_identifier = train_identifier(docs)
    if not language_identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return drop_rejected(docs, language_identifier)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars``.

    Exact and near duplicates count as one page, so their shared content is not mistaken for
    boilerplate. A document is dropped only if it consists entirely of boilerplate. Null and empty
    texts pass through unchanged.
    """
    pages_df = docs.select("source", "text", F.struct("*").alias("row"))
    cleaned_df = drop_boilerplate(pages_df, "source", fold_copies=True)
    is_modified = F.col("n_lines_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns.update(text=F.col("text"), n_chars=n_chars)
    filtered_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest ID in each cluster.

    Texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences. See ``pack_documents``."""
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is written to shared storage as Parquet and read back, so losing an
    executor never forces an earlier stage to be recomputed.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
