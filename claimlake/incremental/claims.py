"""Current-state claims table, where corrections overwrite earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimlake.feeds import CLAIM_FEEDS, PATIENT, Tables, get_business_columns
from claimlake.functions.quoting import identifier, quote_identifiers
from claimlake.operators.dedup import group_by_hash
from claimlake.operators.reshape import union_by_name
from claimlake.operators.skew import find_hot_keys
from claimlake.plans.views import standardize_services
from claimlake.runtime import run_in_parallel, materialize_as_table, required_task_count
from claimlake.sources.loads import (
    BUCKET_PART,
    DEFAULT_BUCKETS,
    KeyBuckets,
    KeyedTable,
    LoadLog,
)

MERGE_KEY = ("claim_type", "clm_id", "segment")

# Ordering columns that determine a claim's latest record, and the columns taken from that record.
_PRECEDENCE_COLUMNS = ("last_loaded", "bronze_source_file", "raw_values")
_CONTENT_COLUMNS = (PATIENT, "clm_from_dt", "clm_thru_dt", "payment_amount")


class CurrentClaims:
    """Table holding the most recently loaded record for each claim segment.

    Each row stores its precedence columns, so merges are idempotent and batches may arrive out
    of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = spark
        self.quarantine = LoadLog(spark, f"{path}/quarantine")
        self._table = KeyedTable(
            spark, f"{path}/claims", MERGE_KEY, buckets=KeyBuckets(MERGE_KEY, buckets)
        )

    def merge(self, batch_id: int, bronze: Tables) -> None:
        """Upsert the batch's claims and quarantine rows with a null claim ID."""
        feed_dfs = {feed: bronze[feed] for feed in CLAIM_FEEDS if feed in bronze}
        raw_df = union_by_name(
            df.withColumn("claim_type", F.lit(feed)) for feed, df in feed_dfs.items()
        )
        staged_df, row_count, buckets = self._stage(raw_df)

        def select_staged(template_df: DataFrame, condition: str) -> DataFrame:
            return staged_df.filter(condition).select(
                *map(identifier, template_df.columns)
            )

        missing_id_df = select_staged(raw_df, "clm_id IS NULL")
        keys_df = staged_df.dropna(subset="clm_id").select(*MERGE_KEY)
        incoming_df = union_by_name(
            _select_claim_segments(select_staged(df, f"claim_type = '{feed}'"), feed)
            for feed, df in feed_dfs.items()
        )
        steps = (
            lambda: self.quarantine.add(batch_id, missing_id_df),
            lambda: self._upsert(incoming_df, keys_df, row_count, buckets),
        )
        run_in_parallel(self.spark, lambda step: step(), steps)

    def read(self) -> DataFrame:
        """Return the current claims with their first and last load timestamps."""
        return self._table.read().select(
            *MERGE_KEY, *_CONTENT_COLUMNS, "first_loaded", "last_loaded"
        )

    def _stage(self, raw_df: DataFrame) -> tuple[DataFrame, int, list[int]]:
        """Materialize a batch in one pass, collecting the count and buckets of rows with an ID."""
        if "segment" not in raw_df.columns:
            raw_df = raw_df.withColumn("segment", F.expr("string(NULL)"))
        observation = Observation()
        bucket = F.when(F.isnotnull("clm_id"), self._table.buckets.of_row)
        count_metric = F.count("clm_id").alias("size")
        buckets_metric = F.collect_set(bucket).alias("buckets")
        staged_df = materialize_as_table(
            raw_df.observe(observation, count_metric, buckets_metric)
        )
        return staged_df, observation.get["size"], observation.get["buckets"]

    def _upsert(
        self,
        incoming_df: DataFrame,
        keys_df: DataFrame,
        row_count: int,
        buckets: list[int],
    ) -> None:
        """Upsert changed claims, using one shuffle for deduplication and the bucketed write."""
        incoming_df = incoming_df.withColumn("is_stored", F.lit(False))
        existing_dfs = []
        if self._table.loads():
            existing_dfs = [
                self._table.read_for(keys_df, row_count, buckets).withColumn(
                    "is_stored", F.lit(True)
                )
            ]
        num_tasks = required_task_count(incoming_df, row_count)
        # Pre-aggregate hot keys, since the shuffle would send all rows of a claim to one task.
        if hot_keys := find_hot_keys(keys_df, MERGE_KEY):
            incoming_df = incoming_df.filter(~hot_keys.is_hot).unionByName(
                _changes(incoming_df.filter(hot_keys.is_hot))
            )
        repartitioned_df = self._table.buckets.deal(
            union_by_name([incoming_df, *existing_dfs]), num_tasks
        )
        self._table.upsert(
            _changes(repartitioned_df, BUCKET_PART).drop("is_stored"), grouped=True
        )


def _changes(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Return each claim's latest record and first load time, omitting unchanged claims."""
    merged_df = group_by_hash(df, (*MERGE_KEY, *partition_cols)).agg(
        F.expr("min(first_loaded) AS first_loaded"),
        F.expr("min(first_loaded) FILTER (WHERE is_stored) AS first_stored"),
        F.expr(
            f"max(struct({quote_identifiers(_PRECEDENCE_COLUMNS + _CONTENT_COLUMNS)}, is_stored)) AS winner"
        ),
    )
    changed_df = merged_df.filter(
        "NOT (winner.is_stored AND first_loaded <=> first_stored)"
    )
    return changed_df.select(*MERGE_KEY, "first_loaded", "winner.*")


def _select_claim_segments(claims_df: DataFrame, feed: str) -> DataFrame:
    return standardize_services(claims_df.dropna(subset="clm_id"), feed).selectExpr(
        "feed AS claim_type",
        "clm_id",
        "segment" if "segment" in claims_df.columns else "string(NULL) AS segment",
        "bronze_load_timestamp AS first_loaded",
        "bronze_load_timestamp AS last_loaded",
        "bronze_source_file",
        f"array({quote_identifiers(get_business_columns(claims_df))}) AS raw_values",
        PATIENT,
        "service_date AS clm_from_dt",
        "end_date AS clm_thru_dt",
        "payment_amount",
    )
