"""Entry points for running the models on a directory of bronze ``NAME.parquet`` tables.

Fitted models and their evaluation metrics are saved in a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlake.feeds import FACILITY_FEEDS, FEEDS
from claimlake.learning.anomalies import score_facilities
from claimlake.learning.high_cost import predict_high_cost
from claimlake.learning.next_year_cost import predict_next_year_cost
from claimlake.learning.readmission import predict_readmission
from claimlake.learning.segments import segment_patients
from claimlake.runtime import new_scratch_path
from claimlake.sources.tables import read_table, read_tables


def learn_next_year_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's predicted cost for 2010, with their prior-year and actual costs."""
    output_dir = new_scratch_path(spark, "next_year_cost")
    return predict_next_year_cost(read_tables(spark, data_dir, FEEDS), output_dir)


def learn_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 30-day readmission risk for each discharge from 2010 onward."""
    output_dir = new_scratch_path(spark, "readmission_risk")
    return predict_readmission(
        read_tables(spark, data_dir, ("beneficiary", "inpatient")), output_dir
    )


def learn_high_cost_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each inpatient claim from 2010 onward is high-cost."""
    output_dir = new_scratch_path(spark, "high_cost_claim")
    return predict_high_cost(read_table(spark, data_dir, "inpatient"), output_dir)


def learn_patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by chronic condition burden and care utilization."""
    output_dir = new_scratch_path(spark, "patient_segments")
    return segment_patients(read_tables(spark, data_dir, FEEDS), output_dir)


def learn_provider_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by how anomalous their codes, volumes and payments are relative to peers."""
    return score_facilities(read_tables(spark, data_dir, FACILITY_FEEDS))


def regional_provider_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facility anomalies for a region that delivers both facility claim types in one table."""
    claims = read_table(spark, data_dir, "regional_claims")
    return score_facilities(
        {feed: claims[claims.claim_type == feed] for feed in FACILITY_FEEDS}
    )
