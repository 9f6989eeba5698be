"""Regression tests for the physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from claimlake.analytics import billing, medication, stays
from claimlake.feeds import PATIENT
from claimlake.incremental.claims import CurrentClaims
from claimlake.incremental.history import PatientHistory
from claimlake.incremental.relink import relink_affected_years
from claimlake.operators import asof, dedup
from claimlake.operators.skew import HOT_KEY_THRESHOLD_SETTING
from claimlake.plans import gold, quality, silver, validation, views
from claimlake.plans.history import change_log, compact_history
from claimlake.runtime import ROWS_PER_TASK_SETTING, materialize_as_table
from claimlake.sources.landing import load_packed_landing_files
from claimlake.sources.loads import KeyedTable
from claimlake.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.made_up import make_bronze_df


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def counting_reads(spark):
    """Return a helper that wraps a DataFrame and returns it with a scan-count function."""

    def track_scans(df):
        rows_read = spark.sparkContext.accumulator(0)
        num_rows = df.count()
        tracked = df.mapInArrow(
            lambda batches: (rows_read.add(len(b)) or b for b in batches), df.schema
        )
        return tracked, lambda: rows_read.value / num_rows

    return track_scans


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", ["prescriptions_clean", "diagnosis_normalized"])
def test_cleaning_uses_single_scan_and_no_shuffle(dirty, plan, name):
    operators = parse_plan_operators(plan(silver.silver_table(name, dirty)))
    assert operators.count("Scan") == 1
    assert "Exchange" not in operators


def test_wide_view_prunes_unused_columns(dirty, plan):
    plan_text = plan(
        views.union_services(dirty, ["inpatient", "carrier"]).select("service_date")
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {
        "struct<clm_from_dt:string>"
    }


def test_stored_claims_support_partition_pruning(spark, dirty, plan, tmp_path):
    run = silver.write_silver(spark, dirty, str(tmp_path), tables=["claims_unified"])
    plan_text = plan(run.tables["claims_unified"].filter("claim_year = 2009"))
    assert re.search(r"PartitionFilters: \[.*claim_year#\d+ = 2009", plan_text)


def test_patient_summary_uses_single_shuffle(dirty, plan):
    inputs = (
        silver.silver_table(name, dirty)
        for name in gold.required_silver_tables(["patient_summary"])
    )
    assert (
        parse_plan_operators(plan(gold.patient_summary(*inputs))).count("Exchange") == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda bronze: stays.compute_readmission_rates(bronze["inpatient"]),
        stays.discharge_follow_up,
        billing.visits_during_stays,
    ],
)
def test_as_of_lookups_use_no_joins(dirty, plan, job):
    assert not [
        op
        for op in parse_plan_operators(plan(job(dirty)))
        if "Join" in op or "Cartesian" in op
    ]


def test_facts_join_patient_versions_with_single_equi_join(dirty, plan):
    operators = parse_plan_operators(
        plan(gold.fact_claims(silver.unify_claims(dirty), dirty["beneficiary"]))
    )
    (join,) = [op for op in operators if "Join" in op or "Cartesian" in op]
    assert join in ("BroadcastHashJoin", "SortMergeJoin")


def test_top_n_limit_is_applied_before_shuffle(dirty, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(medication.rank_drugs_by_state(dirty))
    )


def test_validation_avoids_shuffling_file_content_and_python_udfs(
    spark, dirty_dir, plan
):
    files = load_packed_landing_files(read_table(spark, dirty_dir, "landing_files"))
    plan_text = plan(validation.file_reports(files))
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan_text)
    assert not re.search(r"\b(lines|file_content)#", shuffle_input)
    assert not [
        op for op in parse_plan_operators(plan_text) if "Python" in op or "Arrow" in op
    ]


def test_audit_sample_scans_claims_once(dirty, counting_reads):
    claims, scan_count = counting_reads(dirty["inpatient"])
    billing.draw_audit_sample({"inpatient": claims}).collect()
    assert scan_count() == 1


def test_history_merge_scans_batch_once(spark, dirty, counting_reads, tmp_path):
    history = PatientHistory(spark, str(tmp_path))
    history.merge(dirty["beneficiary"])
    batch, scan_count = counting_reads(dirty["beneficiary"])
    history.merge(batch)
    assert scan_count() == 1


def test_claims_merge_scans_each_batch_once(spark, dirty, counting_reads, tmp_path):
    claims = CurrentClaims(spark, str(tmp_path))
    for batch_id in (0, 1):
        batch, scan_count = counting_reads(dirty["inpatient"])
        claims.merge(batch_id, {"inpatient": batch})
        assert scan_count() == 1


def test_hot_key_detection_is_not_repeated_per_fact_table(
    spark, dirty, monkeypatch, tmp_path
):
    facts = ["fact_claims", "fact_prescriptions"]
    silver_tables = {
        name: silver.silver_table(name, dirty)
        for name in gold.required_silver_tables(facts)
    }
    monkeypatch.delattr(asof, "find_hot_keys")
    assert (
        list(gold.write_gold(spark, silver_tables, str(tmp_path), tables=facts))
        == facts
    )


def test_sampled_validation_parses_only_head_rows(spark, dirty_dir):
    files = load_packed_landing_files(read_table(spark, dirty_dir, "landing_files"))
    blocks = validation._read_blocks_with_header_names(files, head_rows=3)
    sampled = validation._select_lines_to_check(blocks, "true", 3).filter(
        "size(malformed) = 0"
    )
    assert sampled.selectExpr("max(size(lines))", "max(line_count) > 100").first() == (
        3,
        True,
    )


def test_patient_history_is_not_broadcast_despite_small_size_estimate(dirty, plan):
    operators = parse_plan_operators(
        plan(gold.fact_claims(silver.unify_claims(dirty), dirty["beneficiary"]))
    )
    assert "BroadcastExchange" not in operators


def test_split_by_keys_respects_broadcast_threshold(
    dirty, plan, configure, split_hot_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", 10)
    fills = dirty["prescription"]
    predicate = f"coalesce({PATIENT} IN ('HOT', 'P1'), true)"
    keys_df = materialize_as_table(fills.filter(predicate).select(PATIENT).distinct())
    matched, unmatched = dedup.split_by_keys(fills, keys_df, [PATIENT])
    assert "BroadcastExchange" not in parse_plan_operators(
        plan(matched)
    ) + parse_plan_operators(plan(unmatched))
    assert_same_rows(matched, fills.filter(predicate))
    assert_same_rows(unmatched, fills.filter(f"NOT {predicate}"))


def max_rows_per_file(df):
    return max(
        row["count"] for row in df.groupBy(F.input_file_name()).count().collect()
    )


def test_write_parallelism_scales_with_fill_count(spark, configure, tmp_path):
    configure(ROWS_PER_TASK_SETTING, 50)
    configure(HOT_KEY_THRESHOLD_SETTING, 20)
    patient_ids = [*map(str, range(1900)), *["0"] * 100]
    rows = (
        {PATIENT: i, "pde_id": str(n), "srvc_dt": "20090601"}
        for n, i in enumerate(patient_ids)
    )
    fills = make_bronze_df(spark, "prescription", *rows)
    silver_tables = {
        "prescriptions_clean": silver.clean_prescriptions(fills.coalesce(1)),
        "beneficiary_clean": make_bronze_df(spark, "beneficiary", {PATIENT: "0"}),
    }
    (fact,) = gold.write_gold(
        spark, silver_tables, str(tmp_path), tables=["fact_prescriptions"]
    ).values()
    assert max_rows_per_file(fact) <= 100
    assert fact.selectExpr("count(*)", "sum(patient_version)").first() == (2000, 101)


def test_referential_integrity_check_on_facts_built_in_small_tasks(
    spark, configure, tmp_path
):
    def make_services_df(feed, date_col):
        rows = ({PATIENT: str(n // 2), date_col: "20090601"} for n in range(600))
        return make_bronze_df(spark, feed, *rows).coalesce(1)

    configure(ROWS_PER_TASK_SETTING, 60)
    bronze = {
        "beneficiary": make_bronze_df(spark, "beneficiary", {PATIENT: "0"}),
        "carrier": make_services_df("carrier", "clm_from_dt"),
        "prescription": make_services_df("prescription", "srvc_dt"),
    }
    fk_tables = sorted(
        {table for foreign_key in quality.FOREIGN_KEYS for table in foreign_key[:2]}
    )
    silver_tables = {
        name: silver.silver_table(name, bronze)
        for name in gold.required_silver_tables(fk_tables)
    }
    gold_tables = gold.write_gold(spark, silver_tables, str(tmp_path), tables=fk_tables)
    assert max_rows_per_file(gold_tables["fact_claims"]) <= 120
    assert max_rows_per_file(gold_tables["fact_prescriptions"]) <= 120
    patient_checks = quality.check_referential_integrity(gold_tables).filter(
        "dimension_table = 'dim_patient'"
    )
    assert [row[2:] for row in patient_checks.collect()] == [(600, 0, 598, 299)] * 2


def make_snapshots_df(spark, patient_ids):
    """Build two synthetic snapshots per entry in ``patient_ids``, each with a unique county."""
    rows = (
        {
            PATIENT: str(patient_id),
            "loaded": load_date,
            "bene_county_cd": f"{load_date}/{n}",
        }
        for n, patient_id in enumerate(patient_ids)
        for load_date in ("2008-01-05", "2009-01-05")
    )
    return make_bronze_df(spark, "beneficiary", *rows)


def max_rows_per_task(df):
    return max(map(len, df.rdd.glom().collect()))


def test_referential_integrity_check_on_dim_patient_built_in_small_tasks(
    spark, configure, tmp_path
):
    configure(ROWS_PER_TASK_SETTING, 100)
    bronze = {
        "beneficiary": make_snapshots_df(spark, range(1000)),
        "carrier": make_bronze_df(spark, "carrier", {PATIENT: "1"}, {PATIENT: "x"}),
        "prescription": make_bronze_df(
            spark, "prescription", {PATIENT: "2"}, {PATIENT: None}
        ),
    }
    fk_tables = sorted(
        {table for foreign_key in quality.FOREIGN_KEYS for table in foreign_key[:2]}
    )
    silver_tables = {
        name: silver.silver_table(name, bronze)
        for name in gold.required_silver_tables(fk_tables)
    }
    gold_tables = gold.write_gold(spark, silver_tables, str(tmp_path), tables=fk_tables)
    assert max_rows_per_file(gold_tables["dim_patient"]) <= 100
    totals = gold_tables["dim_patient"].selectExpr("count(*)", "sum(patient_version)")
    assert totals.first() == (2000, 3000)
    patient_checks = quality.check_referential_integrity(gold_tables).filter(
        "dimension_table = 'dim_patient'"
    )
    assert [row[2:] for row in patient_checks.collect()] == [(2, 0, 1, 1), (2, 1, 0, 0)]


@pytest.mark.parametrize("catch_all_entries", [0, 1000])
@pytest.mark.parametrize("job", [silver.patient_versions, compact_history, change_log])
def test_sort_parallelism_scales_with_snapshot_count(
    spark, configure, job, catch_all_entries
):
    snapshots = make_snapshots_df(spark, [*range(1000), *[0] * catch_all_entries])
    expected = materialize_as_table(job(snapshots))
    configure(ROWS_PER_TASK_SETTING, 100)
    configure(HOT_KEY_THRESHOLD_SETTING, 20)
    actual = job(snapshots)
    assert max_rows_per_task(actual) <= 200
    assert_same_rows(actual, expected)


def test_large_merge_assigns_versions_in_small_tasks_with_single_shuffle(
    spark, configure, plan, monkeypatch, tmp_path
):
    configure(ROWS_PER_TASK_SETTING, 100)
    upserted = []
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda table, rows, batch_id: upserted.append(rows)
    )
    PatientHistory(spark, str(tmp_path)).merge(make_snapshots_df(spark, range(1000)))
    (versions,) = upserted
    assert parse_plan_operators(plan(versions)).count("Exchange") == 1
    assert max_rows_per_task(versions) <= 200


def test_version_window_parallelism_scales_with_snapshot_count(spark, configure, plan):
    configure(ROWS_PER_TASK_SETTING, 100)
    fills = make_bronze_df(spark, "prescription", {PATIENT: "7", "srvc_dt": "20090601"})
    snapshots = make_snapshots_df(spark, range(1000))
    fact = gold.fact_prescriptions(silver.clean_prescriptions(fills), snapshots)
    before_window, _ = plan(fact).split(") Window\n")
    *_, num_partitions = re.findall(r"hashpartitioning\(.*, (\d+)\)", before_window)
    assert int(num_partitions) >= 20
    assert [row.patient_version for row in fact.collect()] == [2]


def test_relinking_scans_snapshots_once(dirty, counting_reads):
    beneficiaries = dirty["beneficiary"]
    fact = materialize_as_table(
        gold.fact_claims(silver.unify_claims(dirty), beneficiaries.limit(0))
    )
    snapshots, scan_count = counting_reads(beneficiaries)
    relink_affected_years(fact, "claim_year", snapshots, beneficiaries).collect()
    assert scan_count() == 1


def test_read_parallelism_scales_with_fill_count(spark, configure, tmp_path):
    configure(ROWS_PER_TASK_SETTING, 25)
    rows = ({PATIENT: str(n), "srvc_dt": "20090601"} for n in range(2000))
    fills = materialize_as_table(
        make_bronze_df(spark, "prescription", *rows).repartition(100)
    )
    with_partition_id = fills.withColumn(
        "pde_id", F.spark_partition_id().cast("string")
    )
    silver_tables = {
        "prescriptions_clean": silver.clean_prescriptions(with_partition_id),
        "beneficiary_clean": make_snapshots_df(spark, [0]),
    }
    original_conf = spark.conf.getAll
    (fact,) = gold.write_gold(
        spark, silver_tables, str(tmp_path), tables=["fact_prescriptions"]
    ).values()
    partition_sizes = [row["count"] for row in fact.groupBy("pde_id").count().collect()]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) <= 150
    assert spark.conf.getAll == original_conf
